"""Test column expressions against Python's Unicode handling and decimal arithmetic. Tax IDs are synthetic."""

import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ledgerfold.frames import create_literal_df
from ledgerfold.functions.money import TOTAL, parse_amount, printed_amount
from ledgerfold.functions.months import sheet_month
from ledgerfold.functions.tax_ids import clean_id, is_personal, shown_id
from ledgerfold.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CLASS,
    normalize_code,
    folded,
    is_blank,
    name_key,
    stripped,
)
from tests.support import collect_tuples


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_tuples(
                df.select("place", expression(F.col("value")).alias("result"))
            )
        )
    ]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@pytest.fixture(scope="module")
def all_characters():
    """Return all assigned Unicode characters in chunks of 100."""
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    return [
        "".join(assigned[start : start + 100]) for start in range(0, len(assigned), 100)
    ]


def test_strips_all_leading_and_trailing_whitespace(spark):
    affixes = ["", "é", "~", *WHITE_SPACE, *"\u200b\ufeff\x00"]
    texts = [f"{prefix}a b{suffix * 2}" for prefix in affixes for suffix in affixes] + [
        "",
        WHITE_SPACE,
    ]
    for strip_fn in (stripped, lambda _: stripped("value")):
        assert evaluate(spark, strip_fn, [*texts, None]) == [*map(str.strip, texts), ""]
    assert evaluate(spark, is_blank, [*texts, None]) == [
        not text.strip() for text in texts
    ] + [True]


def test_whitespace_regex_class_matches_whitespace_constant(spark, all_characters):
    matches = evaluate(
        spark,
        lambda text: F.regexp_replace(text, f"[^{WHITE_SPACE_CLASS}]", ""),
        all_characters,
    )
    assert "".join(matches) == WHITE_SPACE


def test_name_keys_use_full_case_mapping(spark, all_characters):
    # Exclude two letters that gained uppercase mappings in Unicode versions newer than Python's.
    texts = [text.replace("ƛ", "").replace("ɤ", "") for text in all_characters]
    assert evaluate(spark, name_key, texts) == [text.strip().upper() for text in texts]


def test_case_and_accent_folding_matches_python_for_all_scripts(spark, all_characters):
    def reference_fold(text):
        base_chars = (
            c
            for c in unicodedata.normalize("NFKD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return " ".join("".join(base_chars).split()).casefold()

    # The JVM's regex engine cannot match combining marks newer than its Unicode version.
    supported_texts = evaluate(
        spark, lambda text: F.regexp_replace(text, r"\p{Cn}", ""), all_characters
    )
    texts = [
        *supported_texts,
        " ID  do\tUSUÁRIO\xa0",
        "Joa\u0303o",
        "Straße ﬁ Nº",
        "a \u0301 b",
    ]
    assert evaluate(spark, folded, [*texts, None]) == [*map(reference_fold, texts), ""]


def test_clean_id_requires_exactly_eleven_digits(spark):
    cases = {
        "012.345.678-90": "01234567890",
        " CPF 01234567890\n": "01234567890",
        "٠١٢٣٤٥٦٧٨٩٠": "٠١٢٣٤٥٦٧٨٩٠",
        "𝟎1234567890": "𝟎1234567890",
        "²1234567890": "",
        "1234567890": "",
        "01234567890.0": "",
        None: "",
    }
    assert_evaluates_to(spark, clean_id, cases)


def test_formats_tax_ids_and_detects_placeholders(spark):
    assert_evaluates_to(
        spark,
        shown_id,
        {"01234567890": "012.345.678-90", "123": "123", "": "", None: None},
    )
    assert_evaluates_to(
        spark,
        is_personal,
        {"00000000001": True, "10000000000": True, "99999999999": False, "": False},
    )


def test_numeric_codes_are_truncated_to_integers(spark):
    cases = {
        12.9: "12",
        -12.9: "-12",
        11122233344.0: "11122233344",
        float("inf"): None,
        None: None,
    }
    assert_evaluates_to(
        spark, lambda code: normalize_code(code, DoubleType()), cases, "double"
    )
    assert_evaluates_to(
        spark, lambda code: normalize_code(code, StringType()), {"0012": "0012"}
    )


def test_amounts_are_parsed_strictly(spark):
    valid = {
        None: "0",
        "": "0",
        "\xa0 12.5\n": "12.5",
        "+.5": "0.5",
        "7.": "7",
        "1E+2": "100",
        "-0.0000005": "-0.000001",
        "33.330000000000005": "33.33",
        "999999999999.9999994": "999999999999.999999",
        "0" * 50 + "1": "1",
        "1e-0000002": "0.01",
        "0.0e99": "0",
        "5e-99999999999": "0",
    }
    malformed = ["1,50", " ", ".", "-", "1e", "1 0", "1_0", "１", "1d", "NaN"]
    too_large = ["1e12", "999999999999.9999995", "1e999999"]
    cases = {cell: Decimal(amount) for cell, amount in valid.items()} | dict.fromkeys(
        malformed + too_large
    )
    assert_evaluates_to(spark, parse_amount, cases)


def test_amounts_use_brazilian_format_with_half_even_rounding(spark):
    formatted = {
        "-1234567.5": "-1.234.567,50",
        "2.675": "2,68",
        "2.665": "2,66",
        "-0.004": "0,00",
        "999.995": "1.000,00",
    }
    cases = {Decimal(amount): text for amount, text in formatted.items()}
    cases |= {
        None: "0,00",
        Decimal("1234567890123456789.01"): "1.234.567.890.123.456.789,01",
    }
    assert_evaluates_to(spark, printed_amount, cases, TOTAL)


def test_month_is_parsed_from_first_word_of_sheet_name(spark):
    cases = {
        "fev 2025": 2,
        "jan/25": 1,
        "\xa0Dez.\t2024": 12,
        "JANEIRO 2025": 0,
        "2025 JAN": 0,
        "JAN,FEV": 0,
        "": 0,
    }
    assert_evaluates_to(spark, sheet_month, cases | {None: 0})
