"""Branch-by-branch checks of the column cleaners on made-up export text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mandi.functions import cleaning as c


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def run_staged(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = fn(df, "v", out="cleaned")
    assert out.columns == ["i", "v", "cleaned"]
    return [r.cleaned for r in out.orderBy("i").collect()]


def test_price(spark):
    got = run(spark, c.parse_price, ["Rs 1,250.00", "₹999", "Price on Request", "abc", "4.5d", None,
                                     "12,345.67", "inf", "nan", "NA", " 42 ", "₹1,250.00", "1e3", "-5"])
    assert got == [1250.0, 999.0, None, None, None, None, 12345.67, None, None, None, 42.0, 1250.0,
                   1000.0, -5.0]


def test_rating(spark):
    got = run_staged(spark, c.parse_rating, ["4.5 stars", " 3.0 ", "4", "4/5", "4/x", "a/5", "1/2/3",
                                      "4.5 Stars", None, "N/A", "4 / x", "", "5/"])
    assert got == [4.5, 3.0, 4.0, None, 4.0, None, None, None, None, None, 4.0, None, 5.0]


def test_city(spark):
    values = [" BANGLORE ", "Mumbai/Bombay", "madras / chennai", "new-town", "Delhi NCR", "Cochin",
              "Pālakkād", "\tpune\t", None, "NA", "calcutta", "o'brien nagar", "Navi  Mumbai"]
    got = run_staged(spark, c.standardise_city, values)
    assert got == ["Bengaluru", "Mumbai", "Chennai", "New-Town", "Delhi", "Cochin", "Pālakkād",
                   "Pune", None, None, "Kolkata", "O'Brien Nagar", "Navi  Mumbai"]
    # Applying the cleaner to its own output changes nothing.
    assert run_staged(spark, c.standardise_city, got) == got


def test_flags(spark):
    got = run(spark, c.parse_flag, ["Yes", "1", "t", " TRUE ", "y", "No", "f", "0", "maybe", "1.0",
                                    None, "NA", ""])
    assert got == [True] * 5 + [False] * 8


def test_category(spark):
    got = run_staged(spark, c.standardise_category, [
        "Electronics & Accessories", "ELECTRONICSS", "Home-Kitchen", "Handbags",
        "Sports and Fitness", "Fashion/Handbags", "and", None, "null", "electronic  accessories"])
    assert got == ["Electronics", "Electronics", "Home Kitchen", "Hbags", "Sports  Fitness",
                   "Fashion Hbags", "", None, None, "Electronics"]


def test_digit_runs(spark):
    got = run(spark, c.digit_runs, ["-3.5 to 12", "1-2 days", "Same Day", None, "007", "NA"])
    assert got == [[3, 5, 12], [1, 2], [], None, [7], []]


def test_delivery_days(spark):
    got = run_staged(spark, c.parse_delivery_days, [
        "Same Day", "1-2 days", "3", "3.5", "3.0", "-1", "45", "1-2-9", "soon", "30", "31", "Express",
        None, "NA", "courier note: first attempt failed, then 6 days"])
    assert got == [0.0, 1.5, 3.0, 4.0, 1.5, 1.0, None, 1.5, None, 30.0, None, None, None, None, 6.0]


def test_payment(spark):
    got = run_staged(spark, c.standardise_payment, [
        "PhonePe", "CC", "C.O.D", "bnpl", "gift card", "EMI", "net banking", " credit_card ", "Google Pay",
        "wallet", None, "None"])
    assert got == ["UPI", "Card", "Cash", "Cash", "Gift Card", "Emi", "Net Banking", "Card", "UPI",
                   "Cash", None, None]


def test_dates(spark):
    got = run(spark, c.parse_order_date, [
        "03/04/2020", "12/25/2020", "2020-1-2", "2020-02-30", "2020-01-02 00:00:00", "25-12-20",
        "2021/3/7", "07.03.2021", "07-03-2021", None, "NaN", "2024-02-29", "31/02/2021"])
    d = dt.date
    assert got == [d(2020, 4, 3), d(2020, 12, 25), d(2020, 1, 2), None, None, None, d(2021, 3, 7),
                   d(2021, 3, 7), d(2021, 3, 7), None, None, d(2024, 2, 29), None]


@pytest.mark.parametrize("text,expected", [
    ("new-delhi", "New-Delhi"), ("3rd avenue", "3Rd Avenue"), ("ÉCOLE", "École"), ("", ""),
])
def test_title_case(spark, text, expected):
    from mandi.functions.text import title_case
    assert run(spark, title_case, [text]) == [expected]


def test_no_python_udfs_in_cleaning_plan(spark, small_dir):
    from mandi.operators.pipeline import clean_orders
    from mandi.sources.tables import Tables
    plan = clean_orders(Tables(spark, small_dir).landing, checkpoint=False)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rating_numerator_rule(spark):
    df = spark.createDataFrame([(0, "4/5"), (1, "4/x"), (2, "a/5"), (3, "1/2/3")], "i int, v string")
    out = c.parse_rating(df, "v", out="r", slash="numerator").orderBy("i")
    assert [r.r for r in out.collect()] == [4.0, 4.0, None, None]


def test_category_word_rule(spark):
    df = spark.createDataFrame([(0, "Sports and Fitness"), (1, "Handbags"), (2, "and")], "i int, v string")
    out = c.standardise_category(df, "v", out="k", and_word_only=True).orderBy("i")
    assert [r.k for r in out.collect()] == ["Sports Fitness", "Handbags", ""]
