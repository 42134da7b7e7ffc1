WITH s AS (
  SELECT c.customer_segment AS segment, sum(f.corrected_price)::DOUBLE AS revenue
  FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
  WHERE c.customer_segment IS NOT NULL
  GROUP BY c.customer_segment
)
SELECT segment, revenue, revenue * 100.0 / (SELECT sum(revenue) FROM s) AS share_pct FROM s
