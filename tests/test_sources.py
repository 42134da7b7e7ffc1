"""CSV round trips of the export and catalog files, and KPI display text."""

from __future__ import annotations

from pyspark.sql import functions as F

from mandi.functions.formatting import format_kpi
from mandi.sources.export import read_catalog_csv, read_export_csv, write_csv
from mandi.sources.tables import LANDING_TEXT_COLUMNS, Tables


def test_export_csv_round_trip(spark, tiny_dir, scratch):
    lines = Tables(spark, tiny_dir).landing.select(*LANDING_TEXT_COLUMNS)
    write_csv(lines, f"{scratch}/export")
    back = read_export_csv(spark, f"{scratch}/export")
    assert back.schema.simpleString() == lines.schema.simpleString()
    # Every line comes back unchanged, except that an empty field reads as NULL.
    expected = lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in LANDING_TEXT_COLUMNS])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_catalog_csv_round_trip(spark, tiny_dir, scratch):
    feed = Tables(spark, tiny_dir).catalog_feed.drop("feed_seq")
    write_csv(feed, f"{scratch}/catalog")
    back = read_catalog_csv(spark, f"{scratch}/catalog")
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_format_kpi(spark):
    df = spark.createDataFrame([(0.0,), (999.0,), (1500.0,), (1234567.0,), (-2500000.0,), (None,)], "x double")
    short = [r[0] for r in df.select(format_kpi("x", unit="₹")).collect()]
    assert short == ["₹0", "₹999", "₹1.5k", "₹1.23M", "₹-2.5M", None]
    assert [r[0] for r in df.select(format_kpi("x", "thousands")).collect()][3] == "1,234,567"
    pct = spark.createDataFrame([(0.14285,)], "x double").select(format_kpi("x", "percent")).first()[0]
    assert pct == "14.29%"
    assert df.select(format_kpi(F.col("x"), "short", precision=0)).collect()[3][0] == "1M"
