"""Three levels of text normalization (`stripped`, `name_key`, `folded`), plus display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Unicode whitespace plus the separators U+001C to U+001F, as a string and as the body of a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x20\x85\p{Z}"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, replacing null with an empty string.

    Trimming is slow, so a column passed by name skips it when both ends are visible ASCII. Column expressions
    do not use this fast path, because the check would evaluate them several times.
    """
    trimmed = F.btrim(or_empty(text), F.lit(WHITE_SPACE))
    if isinstance(text, Column):
        return trimmed
    column = F.col(text)
    last_byte = F.substring(column.cast("binary"), -1, 1)
    return F.when(
        column.between("!", "~") & last_byte.between(b"!", b"~"), column
    ).otherwise(trimmed)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or all whitespace, stopping at the first non-whitespace character.

    Regex matching is slow, so a column passed by name skips it when the value starts with visible ASCII.
    """
    has_content = or_empty(text).rlike(f"[^{WHITE_SPACE_CLASS}]")
    return (
        ~has_content
        if isinstance(text, Column)
        else ~(or_empty(text).between("!", "~") | has_content)
    )


def name_key(text: Column | str) -> Column:
    """Strip and uppercase text for use as a key. Accents and inner whitespace remain significant."""
    return F.upper(stripped(text))


def folded(text: Column | str) -> Column:
    """Remove accents, fold case and collapse whitespace, in any script.

    Spark SQL has neither NFKD normalization nor case folding, so non-ASCII text uses Spark's bundled ICU library.
    Spark allows these calls in projections and filters, so select the result before grouping or joining on it.
    """

    def collapse_whitespace(column: Column) -> Column:
        return F.trim(F.regexp_replace(column, f"[{WHITE_SPACE_CLASS}]+", " "))

    text = or_empty(text)
    unaccented = F.regexp_replace(
        _call_icu("text.Normalizer", "decompose", text), r"\p{M}+", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(collapse_whitespace(text))).otherwise(
        _call_icu("lang.UCharacter", "foldCase", collapse_whitespace(unaccented))
    )


def _call_icu(class_name: str, method: str, text: Column) -> Column:
    return F.java_method(
        F.lit(f"com.ibm.icu.{class_name}"), F.lit(method), text, F.lit(True)
    )


def normalize_code(code: Column, data_type: DataType) -> Column:
    """Cast a family code, card number or ID to a string. Numbers are truncated, so 12.0 matches '12'."""
    if isinstance(data_type, NumericType):
        code = (code - code % 1).try_cast("decimal(38,0)")
    return code.cast("string")


def concat_text(*parts: Column | str | int) -> Column:
    """Concatenate columns and literals as text, returning null if any part is null."""
    return F.concat(*map(F.lit, parts))


def format_cell(text: Column | str, width: int | None = None) -> Column:
    """Format a statement table cell: truncate to `width` characters if given, then uppercase."""
    text = or_empty(text)
    return F.upper(text if width is None else F.substring(text, 1, width))


def to_single_line(text: Column | str) -> Column:
    """Replace control characters and line breaks with spaces so they cannot break the page layout."""
    return F.regexp_replace(text, r"[\p{Cc}\p{Zl}\p{Zp}]", " ")
