"""Helpers for building small test corpora. All generated texts are synthetic."""

import random
import re
import tracemalloc
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerfold.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "size",
    "kept",
    "count",
    "salt",
    "document",
    "copies",
    "node",
    "address",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed: object, n_words: int, vocabulary: int = 400) -> str:
    syllables = "ba Do ki lu mé no pa ri su te vo ß".split()
    lexicon = [
        "".join(random.Random(n).choices(syllables, k=1 + n % 5))
        for n in range(vocabulary)
    ]
    return " ".join(
        random.Random(str(seed)).choices(
            lexicon, [1 / (n + 2) for n in range(vocabulary)], k=n_words
        )
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, negative and duplicate IDs, duplicate rows, and null, blank, short or unusual text."""
    duplicate_text = generate_text("twice", 60)
    null_id_text = generate_text("nameless", 50)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\v\f\r"),
        (-2, "One"),
        (-1, "one"),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9001, generate_text("same ID", 40)),
        (None, null_id_text),
        (None, null_id_text),
        (None, generate_text("alone", 30)),
        (9002, null_id_text),
        (
            9003,
            "nul \0 byte,\u00a0no-break\u2003space, ▁mark, <|endoftext|> 漢字😀 É é\u0085\x1c ",
        ),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose column name collisions."""
    extra_columns_ddl = "".join(f", `{name}` int" for name in CONFLICTING_COLUMN_NAMES)
    return create_literal_df(
        spark,
        schema + extra_columns_ddl,
        [(*row, *range(len(CONFLICTING_COLUMN_NAMES))) for row in rows],
    ).coalesce(3)


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"),
        columns=list(columns or ("doc_id", "text")),
    )
    return list(zip(*arrow_table.to_pydict().values()))


def measure_peak_memory(func) -> tuple[object, int]:
    """Return the result of `func()` and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
