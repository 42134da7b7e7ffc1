"""Views that complement the dashboards: category mix, repeat buyers,
delivery by state, the festival uplift, customer cohorts, sales by
discount band, per-category monthly trends, returns by subcategory,
quarterly growth, sales by day of week and brand shares within
subcategories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.functions.measures import mean, returned_flag, total
from mandi.plans.exploration import daily_sales
from mandi.plans.marts import product_mart, with_calendar, with_customers
from mandi.sources.tables import Tables


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share (%) of each product category within each year.

    The year totals come from a window over the (year, category) cells, a
    handful of rows per year, not over the sales themselves.
    """
    cells = (
        product_mart(Tables(spark, data_dir)).where(F.col("category").isNotNull())
        .groupBy("year", "category").agg(F.sum("corrected_price").alias("exact"))
    )
    year_total = F.sum("exact").over(Window.partitionBy("year"))
    return cells.select(
        "year", "category", F.col("exact").cast("double").alias("revenue"),
        F.try_divide(F.col("exact").cast("double") * 100.0, year_total.cast("double")).alias("share_pct"),
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, customer segment): buying customers, customers with more
    than one order that year, and their share in percent."""
    t = Tables(spark, data_dir)
    orders = with_calendar(t.fact, t.calendar).groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("orders"))
    per_customer = with_customers(orders, t.customers).where(F.col("customer_segment").isNotNull())
    return per_customer.groupBy("year", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
    ).withColumn("repeat_rate_pct",
                 F.col("repeat_customers") * 100.0 / F.col("customers"))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: orders, mean delivery days and return rate (%),
    both rounded to 2 decimals."""
    t = Tables(spark, data_dir)
    n = F.count(F.lit(1))
    return (
        with_customers(t.fact, t.customers).where(F.col("state").isNotNull())
        .groupBy("state").agg(
            n.alias("orders"),
            F.round(mean("delivery_days"), 2).alias("avg_delivery_days"),
            F.round(F.sum(returned_flag("return_status")) * 100.0 / n, 2).alias("return_rate_pct"),
        )
    )


def festival_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean daily sales on festival days, on other days, and their
    ratio (NULL when a year lacks either kind of day)."""
    daily = daily_sales(Tables(spark, data_dir)).withColumn("year", F.year("order_date"))
    festive = F.col("festival_flag") == "Festival"

    def day_mean(cond: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(cond, F.col("total_exact"))).cast("double"), F.count_if(cond))

    return daily.groupBy("year").agg(
        day_mean(festive).alias("festival_avg"),
        day_mean(~festive).alias("regular_avg"),
    ).withColumn("uplift", F.try_divide("festival_avg", "regular_avg"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer retention by first-purchase month.

    A customer's cohort is the month of their first purchase. For every
    cohort and every later month with purchases (``months_since`` = 0 for
    the first month), the number of cohort customers who bought that month,
    the cohort size and their share in percent.

    Each customer's active months are gathered into one set (bounded by the
    calendar, a few hundred entries at most) with partial aggregation, so a
    hot customer with any number of lines costs one small set, and the
    cohort is the set's minimum -- no window over the customers.
    """
    t = Tables(spark, data_dir)
    month_index = F.col("year") * 12 + F.col("month") - 1
    months = (
        with_calendar(t.fact, t.calendar).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.collect_set(month_index).alias("months"))
    )
    cells = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("since").cast("int").alias("months_since"),
        "customers",
        size.alias("cohort_size"),
        (F.col("customers") * 100.0 / size).alias("retention_pct"),
    )


# Discount bands in percent: (label, lowest, highest), both ends included.
DISCOUNT_BANDS = (("0", 0, 0), ("1-20", 0, 20), ("21-40", 20, 40), ("over 40", 40, None))


def discount_band(discount: F.Column) -> tuple[F.Column, F.Column]:
    """Band label and band number of a discount in percent: none (0),
    above 0 up to 20, above 20 up to 40, above 40. NULL or negative
    discounts get no band."""
    label, order = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i, (name, low, high) in reversed(list(enumerate(DISCOUNT_BANDS))):
        cond = (discount == low) if high == low else (discount > low)
        if high is not None and high != low:
            cond = cond & (discount <= high)
        label = F.when(cond, F.lit(name)).otherwise(label)
        order = F.when(cond, F.lit(i)).otherwise(order)
    return label, order


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and mean net price per (subcategory, discount band),
    with the band's orders relative to the subcategory's undiscounted
    orders (NULL when the subcategory has none) -- how demand responds to
    deeper discounts."""
    t = Tables(spark, data_dir)
    label, order = discount_band(F.col("discount_percent").cast("double"))
    cells = (
        t.fact.join(t.products.select("product_id", "subcategory"), "product_id")
        .where(F.col("subcategory").isNotNull())
        .select("subcategory", label.alias("discount_band"), order.alias("band_order"), "corrected_price")
        .where(F.col("discount_band").isNotNull())
        .groupBy("subcategory", "band_order", "discount_band").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("corrected_price").alias("exact"),
            F.count("corrected_price").alias("priced"),
        )
    )
    base = F.max(F.when(F.col("band_order") == 0, F.col("orders"))).over(Window.partitionBy("subcategory"))
    return cells.select(
        "subcategory", "discount_band", F.col("band_order").cast("int").alias("band_order"), "orders",
        F.col("exact").cast("double").alias("revenue"),
        F.try_divide(F.col("exact").cast("double"), F.col("priced")).alias("avg_net_price"),
        F.try_divide(F.col("orders").cast("double"), base).alias("orders_vs_undiscounted"),
    )


def category_moving_average_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product category with the trailing mean of that
    category's last three months with sales (NULL until three exist).

    The window is partitioned by category and runs over the monthly cells,
    at most (categories x calendar months) rows, never over the sales.
    """
    cells = (
        product_mart(Tables(spark, data_dir)).where(F.col("category").isNotNull())
        .groupBy("category", "year", "month").agg(total("corrected_price").alias("revenue"))
    )
    last3 = Window.partitionBy("category").orderBy("year", "month").rowsBetween(-2, Window.currentRow)
    forecast = F.when(F.count("revenue").over(last3) == 3, F.avg("revenue").over(last3))
    return cells.select(
        "category", "year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"),
        "revenue", forecast.alias("forecast"),
    )


def returns_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product subcategory: orders, returned orders, return rate (%,
    2 decimals) and the revenue of the returned orders (0 when none)."""
    t = Tables(spark, data_dir)
    n = F.count(F.lit(1))
    returned = F.col("return_status") == "Returned"
    return (
        t.fact.join(t.products.select("product_id", "subcategory"), "product_id")
        .where(F.col("subcategory").isNotNull())
        .groupBy("subcategory").agg(
            n.alias("orders"),
            F.sum(returned_flag("return_status")).cast("bigint").alias("returned_orders"),
            F.round(F.sum(returned_flag("return_status")) * 100.0 / n, 2).alias("return_rate_pct"),
            F.coalesce(total(F.when(returned, F.col("corrected_price"))), F.lit(0.0)).alias("returned_revenue"),
        )
    )


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per calendar quarter, with the revenue of the
    preceding calendar quarter and the growth against it in percent (NULL
    when that quarter had no sales or zero revenue).

    The previous value is a lag over the quarterly cells (a few per year),
    kept only when it belongs to the directly preceding quarter.
    """
    t = Tables(spark, data_dir)
    cells = with_calendar(t.fact, t.calendar).groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("orders"), total("corrected_price").alias("revenue"))
    index = F.col("year") * 4 + F.col("quarter")
    order = Window.orderBy(index)
    previous = F.when(F.lag(index).over(order) == index - 1, F.lag("revenue").over(order))
    return cells.select("year", "quarter", "orders", "revenue", previous.alias("prev_revenue")).withColumn(
        "growth_pct",
        F.try_divide((F.col("revenue") - F.col("prev_revenue")) * 100.0,
                     F.when(F.col("prev_revenue") != 0, F.col("prev_revenue"))),
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the week (Monday = 1): orders, revenue and mean order
    value of the priced orders, with the weekend flag of that day."""
    t = Tables(spark, data_dir)
    return with_calendar(t.fact, t.calendar).groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("orders"),
        total("corrected_price").alias("revenue"),
        mean("corrected_price").alias("avg_order_value"),
    )


def brand_share_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each brand within its product subcategory, its share of the
    subcategory's revenue in percent and its rank there (1 = highest revenue,
    ties by brand name).

    The windows run over the (subcategory, brand) cells, bounded by the
    catalog, not over the sales.
    """
    t = Tables(spark, data_dir)
    cells = (
        t.fact.join(t.products.select("product_id", "subcategory", "brand"), "product_id")
        .where(F.col("subcategory").isNotNull() & F.col("brand").isNotNull())
        .groupBy("subcategory", "brand").agg(F.sum("corrected_price").alias("exact"))
    )
    within = Window.partitionBy("subcategory")
    subcategory_total = F.sum("exact").over(within).cast("double")
    rank = F.row_number().over(within.orderBy(F.desc("exact"), F.asc("brand")))
    return cells.select(
        "subcategory", "brand", F.col("exact").cast("double").alias("revenue"),
        F.try_divide(F.col("exact").cast("double") * 100.0,
                     F.when(subcategory_total != 0, subcategory_total)).alias("share_pct"),
        rank.alias("brand_rank"),
    )
