"""Tests for column expressions, on inputs where they differ from similar Spark built-ins."""

import re
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from rentalmart.functions.patterns import extract_literal_segments, search_pattern
from rentalmart.functions.pricing import billed_days, fee
from rentalmart.functions.text import (
    capitalize_words,
    fold_case,
    fold_case_sql,
    char_ngrams,
    lower_case,
)
from rentalmart.functions.times import (
    hour_start,
    interval_to_microseconds,
    ceil_to_date,
    timestamp_ntz_literal,
)
from rentalmart.operators.frames import create_small_df
from tests.datasets import parse_ts
from tests.helpers import rows


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mary-jane o'BRIEN", "Mary-Jane O'Brien"),
        ("4TH ave.north", "4th Ave.North"),
        ("  ñandú\tЖЭЛ\n", "  Ñandú\tЖэл\n"),
        ("a_b", "A_B"),
        ("ßa", "ßa"),
        ("😀x", "😀X"),
        ("", ""),
        (None, None),
    ],
)
def test_capitalize_words(spark, text, expected):
    assert (
        evaluate_column(spark, capitalize_words(F.lit(text).cast("string"))) == expected
    )


def test_long_strings_are_not_truncated(spark):
    text = "aB" * 20_000 + " \\%" * 20_000
    assert evaluate_column(spark, capitalize_words(F.lit(text))) == text.capitalize()
    assert evaluate_column(
        spark, extract_literal_segments(search_pattern(F.lit(text)))
    ) == [text.lower().replace("\\", "")]


@pytest.mark.parametrize(
    ("upper", "lower"),
    [
        ("ÁÑÜ", "áñü"),
        ("ЖЭЛ", "жэл"),
        ("ΟΔΟΣ", "οδος"),
        ("İZ", "iz"),
        ("IŞIL", "Işıl"),
        ("SΜ", "ſµ"),
    ],
)
def test_fold_case_ignores_case_and_preserves_length(spark, upper, lower):
    folded = evaluate_column(spark, fold_case(F.lit(upper)))
    assert (
        folded
        == evaluate_column(spark, fold_case(F.lit(lower)))
        == evaluate_column(spark, F.expr(fold_case_sql(f"'{upper}'")))
    )
    assert len(folded) == len(upper)


def test_fold_case_is_invariant_to_case_conversion(spark):
    letters = [
        (letter,)
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter.lower() != letter.upper()
    ]
    folded_variants = (
        fold_case(capitalize_words("letter")),
        fold_case(lower_case("letter")),
        F.expr(fold_case_sql("letter")),
    )
    is_mismatch = F.array(*folded_variants) != F.array_repeat(fold_case("letter"), 3)
    assert (
        rows(create_small_df(spark, letters, "letter string").filter(is_mismatch)) == []
    )


def test_lower_case_preserves_accents_and_spaces(spark):
    assert evaluate_column(spark, lower_case(F.lit(" Á a "))) == " á a "


@pytest.mark.parametrize("text", ["", "ab", "aaaa", "a\nb c", "😀😀x😀"])
def test_char_ngrams_counts_code_points(spark, text):
    assert set(evaluate_column(spark, char_ngrams(F.lit(text), 3))) == set(
        re.findall("(?s)(?=(...))", text)
    )


@pytest.mark.parametrize(
    ("fragment", "pattern", "runs"),
    [
        (None, "%%", []),
        ("M\\atrix", "%matrix%", ["matrix"]),
        ("a_b%c", "%a_b%c%", ["a", "b", "c"]),
        ("100\\%\\\\", "%100\\%\\\\%", ["100%\\"]),
        ("kiln\\", "%kiln\\%", ["kiln%"]),
    ],
)
def test_search_patterns(spark, fragment, pattern, runs):
    pattern_col = search_pattern(F.lit(fragment).cast("string"))
    assert (
        evaluate_column(spark, pattern_col),
        evaluate_column(spark, extract_literal_segments(pattern_col)),
    ) == (pattern, runs)


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 23:00", "2024-01-03 22:59:59.999999", 1),
        ("2024-01-01 23:00", "2024-01-03 23:00", 2),
        ("2024-01-05", "2024-01-01", 1),
        ("2024-01-05", None, 1),
        (None, "2024-01-05", 1),
        ("2023-01-01", "2025-01-01", 731),
        # 02:30 on this date falls in the DST gap of the test session's time zone.
        ("2024-03-10 02:30", "2024-03-12 02:45", 2),
    ],
)
def test_fee_counts_whole_days(spark, start, end, days):
    timestamps = {"rental_date": start, "return_date": end}
    rental = spark.range(1).withColumns(
        {name: F.lit(text).cast("timestamp_ntz") for name, text in timestamps.items()}
    )
    assert tuple(rental.select(billed_days(), fee(), fee(daily_rate=7)).first()) == (
        days,
        500 * days,
        7 * days,
    )


def test_time_functions_ignore_daylight_saving(spark):
    dst_gap_ts = timestamp_ntz_literal("2024-03-10 02:30:00.000001")
    assert evaluate_column(spark, hour_start(dst_gap_ts)) == parse_ts(
        "2024-03-10 02:00"
    )
    assert (
        evaluate_column(
            spark,
            interval_to_microseconds(
                timestamp_ntz_literal("2024-03-10 01:30") - dst_gap_ts
            ),
        )
        == -3_600_000_001
    )
    assert evaluate_column(spark, ceil_to_date(dst_gap_ts)) == date(2024, 3, 11)
    assert evaluate_column(
        spark, ceil_to_date(timestamp_ntz_literal("2024-03-10"))
    ) == date(2024, 3, 10)
