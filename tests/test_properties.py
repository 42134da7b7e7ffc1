"""Property checks of the text functions against Python's own string rules,
and brute-force checks of the warehouse derivations on real lines."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mandi.functions.text import WHITESPACE, read_number, strip, title_case
from mandi.operators import warehouse as wh
from mandi.operators.landing import FILE_ORDER
from mandi.operators.pipeline import clean_orders
from mandi.sources.tables import Tables

ASCII_TEXT = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=30)
SPACED = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab c")), max_size=20)
NUMBERS = st.from_regex(r"\A[+-]?([0-9]{1,6}(\.[0-9]{0,4})?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?\Z")


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(ASCII_TEXT, min_size=1, max_size=40))
def test_title_case_matches_python_on_ascii(spark, values):
    assert _apply(spark, title_case, values) == [v.title() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(SPACED, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    assert _apply(spark, strip, values) == [v.strip() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=40))
def test_read_number_matches_python_float(spark, values):
    assert _apply(spark, read_number, values) == [float(v) for v in values]


def test_calendar_and_customer_rows_match_pandas(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    orders = clean_orders(t.landing)
    pdf = orders.select("order_date", "festival_name", "customer_id", "customer_spending_tier",
                        "customer_city", *FILE_ORDER).toPandas()
    pdf = pdf.sort_values(FILE_ORDER, kind="stable")
    known_dates = set(t.calendar.toPandas()["date_key"])
    first_day = pdf.dropna(subset=["order_date"]).drop_duplicates("order_date")
    want_days = {(d, f) for d, f in zip(first_day.order_date, first_day.festival_name) if d not in known_dates}
    got_days = {(r.date_key, r.festival_name) for r in wh.new_calendar_rows(orders, t.calendar, FILE_ORDER).collect()}
    assert got_days == want_days

    known_ids = set(t.customers.toPandas()["customer_id"])
    first_line = pdf.dropna(subset=["customer_id"]).drop_duplicates("customer_id")
    want = {(r.customer_id, r.customer_spending_tier, r.customer_city)
            for r in first_line.itertuples() if r.customer_id not in known_ids}
    got = {(r.customer_id, r.customer_segment, r.city)
           for r in wh.new_customer_rows(orders, t.customers, FILE_ORDER).collect()}
    assert got == want
    assert pd.Series([g[0] for g in got]).is_unique
