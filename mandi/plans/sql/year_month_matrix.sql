WITH c AS (SELECT d.year, d.month, sum(f.corrected_price)::DOUBLE AS s FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.year, d.month),
     g AS (SELECT y.year, m.range::INTEGER AS month FROM (SELECT DISTINCT year FROM c) y, range(1, 13) m)
SELECT g.year, g.month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][g.month] AS month_abbr,
       coalesce(c.s, 0.0) AS sales
FROM g LEFT JOIN c ON c.year = g.year AND c.month = g.month
