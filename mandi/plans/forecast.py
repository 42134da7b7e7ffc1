"""Forecasts of sales per product subcategory and of spend per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.plans.marts import with_calendar, with_products
from mandi.sources.tables import Tables

FIRST_MONTH = dt.date(2024, 1, 1)
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0
# An order counts this much less for each year that it is older.
YEARLY_DECAY = 0.95
# A customer's own mean order value counts in full only beside this many average orders.
PRIOR_ORDERS = 50


def forecast_months(monthly: DataFrame, first_month: dt.date) -> DataFrame:
    """Forecast ``sales`` of the twelve months from ``first_month`` on.

    ``monthly`` has one row per ``subcategory`` and ``month`` (counted from
    year 0). Single subcategories are too small to show a season of their own, so
    the season (each month's share of a year) and the yearly growth come from all
    of them together. A subcategory's level is the mean of its last two years,
    the older one brought up by a year's growth. Returns ``subcategory``,
    ``month`` and ``forecast``, never negative; months from ``first_month`` on have no influence.
    """
    first = first_month.year * 12 + first_month.month - 1
    past = monthly.where(F.col("month") < first).withColumns({
        "back": F.floor((F.lit(first - 1) - F.col("month")) / 12), "of_year": F.col("month") % 12})
    year = [F.sum(F.when(F.col("back") == i, F.col("sales")).otherwise(0.0)) for i in range(3)]

    # Twelve rows: the season, with the totals of the last three years beside it.
    season = past.groupBy("of_year").agg(*[x.alias(f"m{i}") for i, x in enumerate(year)])
    total = past.agg(*[x.alias(f"t{i}") for i, x in enumerate(year)])
    growth = F.when((F.col("t0") > 0) & (F.col("t2") > 0), F.sqrt(F.col("t0") / F.col("t2"))).otherwise(1.0)
    total = total.withColumn("growth", F.least(F.greatest(growth, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH)))
    whole = total.select(F.struct("*")).scalar()
    season = season.withColumn("all", whole)
    shares = F.array(*[F.when(F.col(f"all.t{i}") > 0, F.col(f"m{i}") / F.col(f"all.t{i}")) for i in range(2)])
    known = F.filter(shares, lambda x: x.isNotNull())
    season = season.select("of_year", F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known)).alias("share"))

    level = past.groupBy("subcategory").agg(*[x.alias(f"y{i}") for i, x in enumerate(year[:2])]).withColumn("all", whole)
    older = F.col("all.t1") > 0
    level = level.select("subcategory", F.col("all.growth").alias("growth"), F.when(
        older, (F.col("y0") + F.col("y1") * F.col("all.growth")) / 2).otherwise(F.col("y0")).alias("level"))
    months = level.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(first + 11)))).withColumn("of_year", F.col("month") % 12)
    value = F.col("level") * F.col("growth") * F.coalesce("share", F.lit(0.0))
    return months.join(season, "of_year", "left").select("subcategory", "month", F.greatest(value, F.lit(0.0)).alias("forecast"))


def subcategory_forecast(spark: SparkSession, data_dir: str, first_month: dt.date = FIRST_MONTH) -> DataFrame:
    """Forecast and true sales of each product subcategory in the twelve months
    from ``first_month`` on, learned from the facts before it."""
    t = Tables(spark, data_dir)
    sold = with_products(with_calendar(t.fact, t.calendar.select("date_key", "year", "month")), t.products.select("product_id", "subcategory"))
    monthly = (sold.where(F.col("subcategory").isNotNull())
               .groupBy("subcategory", (F.col("year") * 12 + F.col("month") - 1).alias("month"))
               .agg(F.sum("corrected_price").cast("double").alias("sales")).withColumn("sales", F.coalesce("sales", F.lit(0.0))))
    start = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return (forecast_months(monthly, first_month).join(monthly, ["subcategory", "month"], "left")
            .select("subcategory", start.alias("month_start"), "forecast", F.coalesce("sales", F.lit(0.0)).alias("actual")))


def forecast_spend(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected spend of each customer in the twelve months from ``as_of`` on.

    Most customers order less than once a year, so one year's spend is mostly chance. A
    customer's share follows from how often it has ever ordered, older orders counting a
    little less, times its mean order value, drawn towards that of all. The shares
    add up to what earlier customers spent in the last twelve months, brought up by the yearly
    growth of all sales. Returns ``customer_id``, ``forecast`` and ``actual``, the true
    sum; facts from ``as_of`` on have no influence on the forecast.
    """
    start, day = F.lit(as_of), F.col("date_key")
    back = F.when(day < start, F.floor(F.months_between(F.date_sub(start, 1), day) / 12))
    price = F.col("corrected_price")
    ahead = (day >= start) & (day < F.add_months(start, 12))

    def spent(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, price)).cast("double"), F.lit(0.0))

    customers = facts.where(F.col("customer_id").isNotNull()).withColumn("back", back).groupBy("customer_id").agg(
        F.count("back").alias("orders"), F.sum(F.pow(F.lit(YEARLY_DECAY), "back")).alias("pace"), F.max("back").alias("since"),
        spent(day < start).alias("spend"), spent(F.col("back") == 0).alias("y0"), spent(F.col("back") == 2).alias("y2"),
        spent(ahead).alias("actual")).where(F.col("orders") > 0)
    mean = customers.agg(F.sum("spend") / F.sum("orders")).scalar()
    share = F.col("pace") * (F.col("spend") + PRIOR_ORDERS * mean) / (F.col("orders") + PRIOR_ORDERS)
    shares = customers.withColumn("share", F.greatest(share, F.lit(0.0)))
    t = shares.agg(F.sum("share").alias("share"), F.sum("y0").alias("y0"), F.sum("y2").alias("y2"),
                   F.sum(F.when(F.col("since") > 0, F.col("y0"))).alias("earlier"))
    growth = F.when((F.col("y0") > 0) & (F.col("y2") > 0), F.sqrt(F.col("y0") / F.col("y2"))).otherwise(1.0)
    growth = F.least(F.greatest(growth, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH))
    # Without customers from before the last twelve months, all count as such.
    rate = t.select(F.when(F.col("share") > 0, F.greatest(F.coalesce("earlier", "y0"), F.lit(0.0)) * growth / F.col("share")).otherwise(0.0)).scalar()
    return shares.select("customer_id", (F.col("share") * rate).alias("forecast"), "actual")


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = FIRST_MONTH) -> DataFrame:
    """Forecast and true spend of every customer with purchases before ``as_of``, in the year from then on."""
    return forecast_spend(Tables(spark, data_dir).fact, as_of)
