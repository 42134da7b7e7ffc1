SELECT transaction_id,
       coalesce(customer_rating::DOUBLE, (SELECT median(customer_rating::DOUBLE) FROM txn_fact)) AS customer_rating
FROM txn_fact
