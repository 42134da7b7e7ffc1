"""Plans that have to stay in bounds when the tables grow."""

from __future__ import annotations

import pytest

from mandi.operators.duplicates import drop_error_groups
from mandi.operators.pipeline import parse_lines
from mandi.plans import suggestions
from mandi.sources.csv_lines import numbered_records
from mandi.sources.tables import Tables


@pytest.fixture()
def no_small_tables(spark):
    """Spark copies no table to all tasks on its own, as if all were large."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_lines_stay_in_place(spark, scratch, no_small_tables):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('x,y\n1,"two\nlines"\n2,b\n')
    records = numbered_records(spark, f"{scratch}/a.csv")
    assert "SortMergeJoin" not in plan(records)
    assert [r.record for r in records.orderBy("src_row").collect()] == ['1,"two\nlines"', "2,b"]


def test_lines_stay_in_place_when_duplicates_are_dropped(spark, tiny_dir, no_small_tables):
    lines = Tables(spark, tiny_dir).landing
    moved, kept = drop_error_groups(lines), drop_error_groups(lines, store=True)
    assert "SortMergeJoin" in plan(moved) and "SortMergeJoin" not in plan(kept)
    assert 0 < kept.count() < lines.count()
    assert kept.exceptAll(moved).count() == moved.exceptAll(kept).count() == 0


def test_many_groups_of_duplicates_are_joined_by_key(spark, tiny_dir, monkeypatch):
    lines = Tables(spark, tiny_dir).landing
    few = drop_error_groups(lines, store=True)
    monkeypatch.setattr("mandi.operators.duplicates.FEW_GROUPS", 0)
    many = drop_error_groups(lines, store=True)
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_more_offers_get_more_tasks(spark, tiny_dir, monkeypatch):
    usual = suggestions.product_suggestions(spark, tiny_dir).collect()
    monkeypatch.setattr(suggestions, "TASK_OFFERS", 20)
    spread = suggestions.product_suggestions(spark, tiny_dir)
    assert spread.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sorted(spread.collect()) == sorted(usual)


def test_jvm_compiles_the_line_parsers(spark, tiny_dir):
    """The JVM interprets methods above 8,000 bytes, which is far slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parsed = parse_lines(spark.read.parquet(f"{tiny_dir}/txn_raw.parquet"))
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(parsed._jdf.queryExecution().executedPlan())
        sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes and max(sizes) <= 8000
