SELECT payment_method, count(*) AS count FROM txn_raw GROUP BY payment_method
