WITH s AS (SELECT p.product_id, sum(f.customer_rating)::DOUBLE / count(f.customer_rating) AS avg_rating,
                  count(*)::DOUBLE AS total_sales
           FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY p.product_id, p.product_name)
SELECT CASE WHEN count(*) >= 2 AND var_pop(avg_rating) > 0 AND var_pop(total_sales) > 0
            THEN round(corr(avg_rating, total_sales), 3) END AS corr
FROM s WHERE avg_rating IS NOT NULL
