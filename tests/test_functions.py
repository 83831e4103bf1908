import math
from datetime import date, datetime, timezone
from fractions import Fraction

from pyspark.sql.functions import col

from stormledger.functions.dates import utc_date
from stormledger.functions.numeric import (
    flag,
    is_finite,
    is_positive,
    percent,
    integer_divide,
    ratio,
    rounded_ratio,
)
from stormledger.functions.text import is_full_match, normalize_text
from tests.compare import assert_rows
from tests.conftest import configured


def test_percent_rounds_ties_exactly(table):
    pairs = [(part, count) for count in (7, 80, 400, 2000) for part in range(count + 1)]
    result_df = table("part long, count long", *pairs).select(
        "part",
        "count",
        percent("part", "count"),
        percent("part", "count", ties_to_even=True),
    )
    tenths = [Fraction(1000 * part, count) for part, count in pairs]
    assert_rows(
        result_df,
        [
            (*p, math.floor(t + Fraction(1, 2)) / 10, round(t) / 10)
            for p, t in zip(pairs, tenths)
        ],
    )


def test_rounded_ratio_handles_negative_large_and_null_values(table):
    df = table(
        "sum long, count long", (-201, 200), (2**63 - 1, 2**62), (5, 0), (None, 3)
    )
    assert_rows(
        df.select(rounded_ratio("sum", "count", 2)),
        [(-1.01,), (2.0,), (None,), (None,)],
    )


def test_integer_divide_is_exact_and_ratio_is_null_for_zero_divisor(table):
    result_df = table("big long", (2**62 + 10_001,)).select(
        integer_divide("big", 10_000), ratio("big", 0)
    )
    assert_rows(result_df, [((2**62 + 10_001) // 10_000, None)])


def test_nan_is_neither_finite_nor_positive(table):
    df = table("x double", (1.0,), (0.0,), (math.inf,), (math.nan,), (None,))
    result_df = df.select("x", flag(is_finite("x")), flag(is_positive("x")))
    assert_rows(
        result_df,
        [(1.0, 1, 1), (0.0, 1, 0), (math.inf, 0, 1), (math.nan, 0, 0), (None, 0, 0)],
    )


def test_utc_date_ignores_session_time_zone(spark, table):
    timestamps = [
        datetime(2025, 6, 1, 23, 59, 59, 999_999),
        datetime(2025, 6, 2),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        dates_df = table(
            "at timestamp", *((ts.replace(tzinfo=timezone.utc),) for ts in timestamps)
        ).select(utc_date("at"))
        assert_rows(
            dates_df, [(date(2025, 6, 1),), (date(2025, 6, 2),), (date(1969, 12, 31),)]
        )


def test_full_match_rejects_trailing_newline(table):
    zip_codes_df = table("zip string", ("00901",), ("00901\n",))
    assert_rows(
        zip_codes_df.select("zip", is_full_match(col("zip"), "[0-9]{5}")),
        [("00901", True), ("00901\n", False)],
    )


def test_normalize_text(table):
    towns_df = table(
        "town string", (" Pen\u0303a ",), ("PE\u00d1A",), ("\tx",), (None,)
    )
    assert_rows(
        towns_df.select(normalize_text(col("town"))),
        [("PEÑA",), ("PEÑA",), ("\tX",), (None,)],
    )
