"""Column expressions shared by several corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    return or_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(or_empty(text), WHITE_SPACE_PATTERN), "")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark otherwise re-evaluates it at each use, even in a lambda."""
    return F.transform(F.array(value), body)[0]


def row_key() -> Column:
    """Build a document key that works with null or duplicate `doc_id`s. Only rows with equal ID and text share it."""
    return F.concat_ws(
        "/",
        "doc_id",
        F.hex(F.xxhash64(to_utf8("text"))),
        F.hex(F.crc32(to_utf8("text"))),
    )


def nulls_last(name: str) -> list[Column]:
    """Return struct fields that sort a column's nulls last, so that `min` prefers non-null values."""
    return [F.isnull(name).alias(f"no_{name}"), F.col(name)]
