"""Corpus preparation for language models: filtering, deduplication, scoring, mining, mixing and tokenization.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise, null text is treated
as empty, every input row gets its own result even if its `doc_id` is null or duplicated, empty input produces empty
output, and other columns are ignored or passed through unchanged, regardless of their names.
"""
