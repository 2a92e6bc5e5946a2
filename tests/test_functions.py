"""Column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from verba.functions import (
    calendar_month_gap,
    elapsed_month_gap,
    money_text,
    parse_amount,
    parse_brl_amount,
    parse_date,
    parse_int,
    percent_of,
    short_decimal_text,
    strip_cpf_punctuation,
    strip_tax_punctuation,
)
from verba.functions.ratio import mean_money


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_brazilian_amounts(spark):
    got = _one(spark, ["2.160.655,00", "500.000,00", "", "abc", "-", "1500.50", None], parse_brl_amount)
    assert got == [Decimal("2160655.00"), Decimal("500000.00"), None, None, None, Decimal("150050.00"), None]


def test_plain_amounts_round_half_up(spark):
    got = _one(spark, ["409.47", "1.005", "-2.345", "1.234,56", "", "7", "12345678.0"], parse_amount)
    assert got == [Decimal("409.47"), Decimal("1.01"), Decimal("-2.35"), None, None, Decimal("7.00"),
                   Decimal("12345678.00")]


def test_integers(spark):
    assert _one(spark, ["2019", "-3", "2019.0", "x", "", None], parse_int) == [2019, -3, None, None, None, None]


def test_dates(spark):
    got = _one(spark, ["2019-11-05T00:00:00", "2019-11-05", "05/03/2024", "2023-02-30", "31/02/2023", "", "x"],
               parse_date)
    assert got == [dt.date(2019, 11, 5), dt.date(2019, 11, 5), dt.date(2024, 3, 5), None, None, None, None]


def test_tax_ids(spark):
    assert _one(spark, ["98.005.448/0001-00", "123.456.789-01"], strip_tax_punctuation) == [
        "98005448000100", "12345678901"]
    assert _one(spark, ["***.456.789-**"], strip_cpf_punctuation) == ["***456789**"]


def test_short_decimal_and_money_text(spark):
    decimals = [Decimal(x) for x in ["45.50", "100.00", "41.27", "126.00"]]
    assert _one(spark, decimals, short_decimal_text, "v decimal(20,2)") == ["45.5", "100.0", "41.27", "126.0"]
    amounts = [Decimal(x) for x in ["7000.00", "5880.02", "1234.565", "-1234.5"]]
    assert _one(spark, amounts, money_text, "v decimal(20,3)") == ["7,000.00", "5,880.02", "1,234.57", "-1,234.50"]


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("3168.27"), Decimal("600.00")), (Decimal("1674.71"), Decimal("744316.86")),
         (Decimal("12600.00"), Decimal("10000.00")), (Decimal("1.00"), Decimal("0.00")),
         (Decimal("-1.00"), Decimal("8.00"))],
        "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(percent_of(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("528.05"), Decimal("0.22"), Decimal("126.00"), None, Decimal("-12.50")]


def test_mean_money(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.05"), 2)], "s decimal(18,2), n long")
    assert [r[0] for r in df.select(mean_money(F.col("s"), F.col("n"))).collect()] == [
        Decimal("3.33"), Decimal("0.03")]


def test_month_gaps(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 31), dt.date(2024, 1, 1)), (dt.date(2023, 1, 15), dt.date(2024, 1, 15)),
         (dt.date(2024, 3, 20), dt.date(2024, 3, 10))],
        "a date, b date")
    rows = df.select(calendar_month_gap(F.col("a"), F.col("b")), elapsed_month_gap(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(12, 11), (12, 12), (0, -1)]
