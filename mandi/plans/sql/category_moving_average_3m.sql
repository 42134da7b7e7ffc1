WITH m AS (SELECT p.category, d.year, d.month, sum(f.corrected_price)::DOUBLE AS revenue
           FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id
           WHERE p.category IS NOT NULL GROUP BY p.category, d.year, d.month)
SELECT category, year, month, make_date(year, month, 1) AS month_start, revenue,
       CASE WHEN count(revenue) OVER w = 3 THEN avg(revenue) OVER w END AS forecast
FROM m WINDOW w AS (PARTITION BY category ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
