WITH bought AS (SELECT DISTINCT customer_id, product_id FROM txn_fact),
sizes AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id HAVING count(*) >= 20)
SELECT product_a, product_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       customers_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM txn_fact) / (a.customers * b.customers) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
WHERE customers_both * (SELECT count(DISTINCT customer_id) FROM txn_fact) > a.customers * b.customers
