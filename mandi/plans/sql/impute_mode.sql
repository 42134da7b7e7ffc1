SELECT customer_id,
       coalesce(age_range, (SELECT age_range FROM customer_dim WHERE age_range IS NOT NULL
                            GROUP BY age_range ORDER BY count(*) DESC, age_range LIMIT 1)) AS age_range
FROM customer_dim
