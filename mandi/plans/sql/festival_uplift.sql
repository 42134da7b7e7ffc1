WITH dd AS (
  SELECT d.date_key, sum(f.corrected_price) AS total_exact,
         d.festival_name IS NOT NULL AND d.festival_name <> 'No Festival' AS festive
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.date_key, d.festival_name),
y AS (
  SELECT year(date_key)::INTEGER AS year,
         sum(total_exact) FILTER (WHERE festive)::DOUBLE / nullif(count(*) FILTER (WHERE festive), 0) AS festival_avg,
         sum(total_exact) FILTER (WHERE NOT festive)::DOUBLE / nullif(count(*) FILTER (WHERE NOT festive), 0) AS regular_avg
  FROM dd GROUP BY 1)
SELECT year, festival_avg, regular_avg, festival_avg / nullif(regular_avg, 0) AS uplift FROM y
