WITH s AS (SELECT return_status, count(*) AS count FROM txn_fact WHERE return_status IS NOT NULL GROUP BY return_status)
SELECT return_status, count, count * 100.0 / (SELECT sum(count) FROM s) AS share_pct FROM s
