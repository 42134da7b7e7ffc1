SELECT transaction_id,
       coalesce(delivery_days::DOUBLE, (SELECT sum(delivery_days)::DOUBLE / count(delivery_days) FROM txn_fact)) AS delivery_days
FROM txn_fact
