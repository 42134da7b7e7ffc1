SELECT r.src_row, r.transaction_id FROM txn_raw r WHERE r.transaction_id IN (SELECT transaction_id FROM txn_fact WHERE transaction_id IS NOT NULL)
