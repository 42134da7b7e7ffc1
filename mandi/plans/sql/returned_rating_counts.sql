SELECT customer_rating::DOUBLE AS customer_rating, count(*) AS count
FROM txn_fact WHERE return_status = 'Returned' AND customer_rating IS NOT NULL GROUP BY customer_rating
