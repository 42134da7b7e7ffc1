WITH s AS (SELECT p.product_id, p.product_name, count(*) AS sales_count
           FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY p.product_id, p.product_name)
SELECT (row_number() OVER (ORDER BY sales_count DESC, product_id))::INTEGER AS rank, product_id, product_name, sales_count,
       sales_count / (SELECT max(sales_count) FROM s)::DOUBLE AS turnover_score
FROM s ORDER BY rank LIMIT 10
