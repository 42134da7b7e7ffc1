"""mandi: retail order analytics on Spark.

Cleans the raw order export, maintains a star-schema warehouse (calendar,
customers, products, transactions) and answers the business questions of
the sales dashboards, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
