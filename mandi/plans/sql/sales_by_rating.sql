SELECT customer_rating::DOUBLE AS customer_rating, sum(corrected_price)::DOUBLE AS sales
FROM txn_fact WHERE customer_rating IS NOT NULL GROUP BY customer_rating
