"""Test all corpus queries on empty tables, against reference SQL where available, and in the end-to-end pipeline."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from ledgerfold.llm import queries, queries_sql
from ledgerfold.llm.piece_encoding import decode_pieces
from ledgerfold.llm.tokenizer_files import get_tokenizer_path
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
TOKENIZING_QUERIES = [corpus_pipeline.run, queries.sampled_pieces, queries.token_counts]
QUERIES = [
    queries.url_verdicts,
    queries.source_mix,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.archived_pages,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.quality_verdicts,
    queries.collocations,
    queries.toxicity_scores,
]
SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.collocations: queries_sql.COLLOCATIONS,
}


def write_corpus(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_on_empty_tables(spark, data_dir, query_fns):
    data_dir = write_corpus(spark, data_dir)
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(lambda query: query(spark, data_dir).collect(), query_fns))


def test_queries_return_no_rows_on_empty_tables(spark, tmp_path):
    assert not any(run_on_empty_tables(spark, tmp_path, QUERIES))


def test_tokenizing_queries_return_no_rows_on_empty_tables(
    spark, tmp_path, tokenizer_files
):
    assert not any(run_on_empty_tables(spark, tmp_path, TOKENIZING_QUERIES))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


@pytest.mark.usefixtures("tokenizer_files")
@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.sampled_pieces],
    ids=lambda query: query.__name__,
)
def test_per_document_queries_prune_columns_and_avoid_shuffles(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
        and "Exchange" not in plan
    )


def test_pipeline_drops_only_low_quality_and_duplicate_documents(
    spark, tmp_path, tokenizer_files
):
    valid_rows = [(n, generate_text(n, 200)) for n in range(40)]
    rejected_rows = [
        (50, valid_rows[1][1].replace(" ", "\n")),
        (51, apply_random_edits(valid_rows[2][1], 2, 1)),
        (52, "buy now " * 100),
        *((60 + n, generate_text(-n, 200).replace(" ", "### ")) for n in range(6)),
    ]
    docs = [
        (*row, None if i % 2 else "web")
        for i, row in enumerate([*valid_rows, *rejected_rows, *make_edge_case_rows()])
    ]
    labels = [
        *((n, 1, 0) for n in range(25)),
        (60, 0, None),
        (None, 1, 0),
        (61, None, None),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=docs, labels=labels)
    )
    actual = Counter(
        collect_tuples(
            decode_pieces(
                encoded_df.filter("lossless"), get_tokenizer_path(queries.PIECE_MODEL)
            )
        )
    )
    valid_edge_cases = [
        row for row in make_edge_case_rows() if row[0] in (9001, 9002)
    ] + [(None, generate_text("alone", 30))]
    assert set(actual) == {*valid_rows, *valid_edge_cases} and set(actual.values()) == {
        1,
        2,
    }
