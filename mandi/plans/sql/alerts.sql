WITH m AS (
  SELECT sum(f.delivery_days)::DOUBLE / count(f.delivery_days) AS delivery,
         count(*) FILTER (WHERE f.return_status = 'Returned')::DOUBLE / nullif(count(*), 0) AS returns,
         sum(f.customer_rating)::DOUBLE / count(f.customer_rating) AS rating
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id JOIN product_dim p ON f.product_id = p.product_id),
a AS (
  SELECT 'SLOW_DELIVERY' AS code, delivery AS metric, 7.0::DOUBLE AS threshold FROM m WHERE delivery > 7
  UNION ALL SELECT 'HIGH_RETURNS', returns, 0.10::DOUBLE FROM m WHERE returns > 0.10
  UNION ALL SELECT 'LOW_RATING', rating, 3.5::DOUBLE FROM m WHERE rating < 3.5)
SELECT code, metric, threshold FROM a
UNION ALL SELECT 'HEALTHY', NULL::DOUBLE, NULL::DOUBLE WHERE NOT EXISTS (SELECT 1 FROM a)
