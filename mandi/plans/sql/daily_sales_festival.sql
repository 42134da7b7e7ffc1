WITH dd AS (SELECT d.date_key AS order_date, d.festival_name, sum(f.corrected_price) AS total_exact,
              CASE WHEN d.festival_name IS NULL OR d.festival_name = 'No Festival' THEN 'No Festival' ELSE 'Festival' END AS festival_flag
       FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.date_key, d.festival_name)
SELECT order_date, total_exact::DOUBLE AS total_sales, festival_flag FROM dd
