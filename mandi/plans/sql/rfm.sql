SELECT customer_id, count(transaction_id) AS frequency, sum(corrected_price)::DOUBLE AS monetary
FROM txn_fact WHERE customer_id IS NOT NULL GROUP BY customer_id
