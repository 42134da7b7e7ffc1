"""Tiny made-up warehouse tables written to a scratch folder for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

FACT_SCHEMA = ("transaction_id string, date_key date, customer_id string, product_id string, "
               "original_price_inr decimal(10,2), discount_percent decimal(4,2), delivery_days int, "
               "payment_method string, corrected_price decimal(10,2), return_status string, "
               "customer_rating decimal(2,1)")
CAL_SCHEMA = ("date_key date, day_of_week int, day_name string, day_of_month int, month int, "
              "month_name string, quarter int, year int, is_weekend boolean, festival_name string")
CUST_SCHEMA = ("customer_id string, customer_segment string, city string, state string, tier string, "
               "age_range string, is_prime_member boolean")
PROD_SCHEMA = ("product_id string, product_name string, category string, subcategory string, "
               "brand string, model string, launch_year int, base_price_2015 decimal(10,2), "
               "weight_kg decimal(5,2), product_rating decimal(2,1), is_prime_eligible boolean")
FEED_SCHEMA = ("product_id string, product_name string, category string, subcategory string, "
               "brand string, model string, launch_year bigint, base_price_2015 double, "
               "weight_kg double, rating double, is_prime_eligible boolean, feed_seq bigint")


def calendar_rows(spark, start: dt.date, days: int):
    from mandi.operators.warehouse import calendar_rows as derive
    dates = spark.createDataFrame([(start + dt.timedelta(days=i), None) for i in range(days)],
                                  "date_key date, festival_name string")
    return derive(dates)


def fact_row(tid, day, cust="C1", prod="P1", price="100.00", delivery=3, status="Delivered", rating="4.0"):
    money = Decimal(price)
    return (tid, day, cust, prod, money, Decimal("0.00"), delivery, "UPI", money, status,
            Decimal(rating) if rating is not None else None)


def write_warehouse(spark, folder: str, fact_rows, customers=None, products=None, calendar=None, feed=None):
    """Write the six tables (landing lines empty) and return ``folder``."""
    calendar = calendar or calendar_rows(spark, dt.date(2022, 1, 1), 3 * 366)
    customers = customers or [("C1", "Premium", "Pune", "Maharashtra", "Tier1", "26-35", True)]
    products = products or [("P1", "Widget", "Electronics", "Laptops", "B1", "M1", 2020,
                             Decimal("10.00"), Decimal("1.00"), Decimal("4.0"), True)]
    spark.createDataFrame(fact_rows, FACT_SCHEMA).write.parquet(f"{folder}/txn_fact.parquet")
    calendar.write.parquet(f"{folder}/time_dim.parquet")
    spark.createDataFrame(customers, CUST_SCHEMA).write.parquet(f"{folder}/customer_dim.parquet")
    spark.createDataFrame(products, PROD_SCHEMA).write.parquet(f"{folder}/product_dim.parquet")
    spark.createDataFrame(feed or [], FEED_SCHEMA).write.parquet(f"{folder}/catalog_feed.parquet")
    return folder
