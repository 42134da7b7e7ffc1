WITH dd AS (SELECT d.date_key AS order_date, d.festival_name, sum(f.corrected_price) AS total_exact,
              CASE WHEN d.festival_name IS NULL OR d.festival_name = 'No Festival' THEN 'No Festival' ELSE 'Festival' END AS festival_flag
       FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.date_key, d.festival_name),
     q AS (SELECT festival_flag, quantile_cont(total_exact::DOUBLE, 0.25) AS q1, quantile_cont(total_exact::DOUBLE, 0.5) AS median,
                  quantile_cont(total_exact::DOUBLE, 0.75) AS q3 FROM dd GROUP BY festival_flag)
SELECT q.festival_flag, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN (SELECT festival_flag, total_exact::DOUBLE AS x FROM dd) v ON v.festival_flag = q.festival_flag
GROUP BY q.festival_flag, q1, median, q3
