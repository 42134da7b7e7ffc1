WITH lines AS (
  SELECT p.subcategory, f.corrected_price, f.discount_percent::DOUBLE AS d
  FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id
  WHERE p.subcategory IS NOT NULL),
banded AS (
  SELECT subcategory, corrected_price,
         CASE WHEN d = 0 THEN 0 WHEN d > 0 AND d <= 20 THEN 1 WHEN d > 20 AND d <= 40 THEN 2 WHEN d > 40 THEN 3 END AS band_order
  FROM lines),
cells AS (
  SELECT subcategory, band_order, count(*) AS orders, sum(corrected_price)::DOUBLE AS revenue,
         sum(corrected_price)::DOUBLE / nullif(count(corrected_price), 0) AS avg_net_price
  FROM banded WHERE band_order IS NOT NULL GROUP BY ALL)
SELECT subcategory, ['0', '1-20', '21-40', 'over 40'][band_order + 1] AS discount_band, band_order::INTEGER AS band_order,
       orders, revenue, avg_net_price,
       orders::DOUBLE / nullif(max(CASE WHEN band_order = 0 THEN orders END) OVER (PARTITION BY subcategory), 0) AS orders_vs_undiscounted
FROM cells
