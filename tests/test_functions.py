"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from safemart.functions import (
    is_blank, is_valid_date, is_valid_number, is_valid_ssn, mask_email, mask_name, mask_phone,
    parse_date, parse_decimal, tokenize,
)


def one_col(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_token_matches_known_digest(spark):
    assert one_col(spark, ["M00001"], lambda c: tokenize(c, "test-salt")) == ["tok_349e85875ee4"]


def test_token_is_null_for_blank_and_keeps_spaces(spark):
    out = one_col(spark, [None, "", "  ", "\t", " M1", "M1"], lambda c: tokenize(c, "s"))
    assert out[:4] == [None, None, None, None]
    assert out[4] != out[5] and out[4].startswith("tok_") and len(out[4]) == 16


def test_token_length_and_salt_are_checked(spark):
    with pytest.raises(ValueError):
        tokenize(F.col("v"), "")
    assert len(one_col(spark, ["M1"], lambda c: tokenize(c, "s", 32))[0]) == 36


def test_mask_name(spark):
    vals = ["Ann Marie Lee", "Ann", "  Émile\t\tZola ", "", "   ", None, "ø", "a　b"]
    assert one_col(spark, vals, mask_name) == ["A*** L***", "A***", "É*** Z***", "", "", "", "ø***", "a*** b***"]


def test_mask_email(spark):
    vals = ["a@b@c.org", "x@", "no-at-sign", None, " pad@ex.com "]
    assert one_col(spark, vals, mask_email) == ["m***@c.org", "m***@", "", "", "m***@ex.com "]


def test_mask_phone(spark):
    vals = ["(555) 010-1234", "12", "", None, "555.010.99", "+1 555 0101 2345"]
    assert one_col(spark, vals, mask_phone) == ["***-***-1234", "***", "***", "", "***-***-1099", "***-***-2345"]


def test_dates(spark):
    vals = ["2025-02-28", "2025-02-30", "03/15/2025", "2025-3-1", "2025/03/01", "not-a-date",
            " 2025-03-01", "2025-03-01 ", "", None, "2024-02-29"]
    assert one_col(spark, vals, is_valid_date) == [True, False, False, False, False, False, False, False, False,
                                                    False, True]
    assert one_col(spark, ["2025-02-30", "2025-01-31"], parse_date)[0] is None


def test_blank(spark):
    assert one_col(spark, ["", " ", "\t\n", None, "\u00a0\u2003", "x", " x "], is_blank) == [True] * 5 + [False] * 2


def test_numbers(spark):
    vals = [" 12.50 ", "-3.10", "1e3", "$12.50", "1,234.50", "NaN", "n/a", "", "Infinity", ".5", "5.", "+2"]
    assert one_col(spark, vals, is_valid_number) == [True, True, True, False, False, False, False, False, False,
                                                      True, True, True]
    parsed = one_col(spark, ["12.345", "12.344", "-0.005", "1e3", "NaN"], lambda c: parse_decimal(c, 18, 2))
    assert parsed == [Decimal("12.35"), Decimal("12.34"), Decimal("-0.01"), Decimal("1000.00"), None]


def test_ssn_shape(spark):
    vals = ["912-34-5678", "000-00-0000", "912345678", "INVALID", "123", "", None, "912-34-5678\n",
            "９12-34-5678"]
    assert one_col(spark, vals, is_valid_ssn) == [True, True, False, False, False, False, False, False, False]


def test_whole_seconds_ignore_the_session_time_zone(spark):
    import datetime as dt

    from safemart.functions import to_whole_second

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 999999),)], "t timestamp_ntz")
        assert df.select(to_whole_second("t")).collect()[0][0] == dt.datetime(2026, 3, 8, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
