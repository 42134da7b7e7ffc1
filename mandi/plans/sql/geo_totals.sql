WITH g AS (
  SELECT c.state, c.customer_segment, sum(f.corrected_price) AS revenue,
         count(f.transaction_id) AS tt, count(DISTINCT f.customer_id) AS uc
  FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
  GROUP BY c.state, c.customer_segment
)
SELECT sum(revenue)::DOUBLE AS total_revenue, coalesce(sum(uc), 0)::BIGINT AS total_customers,
       coalesce(sum(tt), 0)::BIGINT AS total_transactions
FROM g
