WITH active AS (
  SELECT DISTINCT f.customer_id, d.year * 12 + d.month - 1 AS m
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key
  WHERE f.customer_id IS NOT NULL),
firsts AS (SELECT m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM active),
cells AS (SELECT cohort, m - cohort AS since, count(*) AS customers FROM firsts GROUP BY ALL),
sized AS (
  SELECT *, max(CASE WHEN since = 0 THEN customers END) OVER (PARTITION BY cohort) AS cohort_size FROM cells)
SELECT make_date((cohort // 12)::INTEGER, (cohort % 12 + 1)::INTEGER, 1) AS cohort_month,
       since::INTEGER AS months_since, customers, cohort_size,
       customers * 100.0 / cohort_size AS retention_pct
FROM sized
