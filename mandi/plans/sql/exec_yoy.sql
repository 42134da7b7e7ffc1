WITH y AS (
  SELECT d.year,
         sum(f.corrected_price)::DOUBLE AS total_revenue,
         count(DISTINCT f.customer_id) AS active_customers,
         count(DISTINCT f.transaction_id) AS total_orders,
         sum(f.corrected_price)::DOUBLE / count(DISTINCT f.transaction_id) AS aov
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key
  WHERE d.year IN (2024, 2023)
  GROUP BY d.year
)
SELECT c.year, c.total_revenue, c.active_customers, c.total_orders, c.aov,
       CASE WHEN coalesce(p.total_revenue <> 0 AND p.active_customers <> 0 AND p.aov <> 0, false)
            THEN (c.total_revenue - p.total_revenue) / p.total_revenue ELSE 0.0 END AS revenue_growth,
       CASE WHEN coalesce(p.total_revenue <> 0 AND p.active_customers <> 0 AND p.aov <> 0, false)
            THEN (c.active_customers::DOUBLE - p.active_customers) / p.active_customers ELSE 0.0 END AS customer_growth,
       CASE WHEN coalesce(p.total_revenue <> 0 AND p.active_customers <> 0 AND p.aov <> 0, false)
            THEN (c.aov - p.aov) / p.aov ELSE 0.0 END AS aov_growth
FROM y c LEFT JOIN y p ON p.year = 2023
WHERE c.year = 2024
