-- txn_ids on two or more rows.
SELECT txn_id, COUNT(*) AS copies FROM card_txns GROUP BY txn_id HAVING COUNT(*) >= 2
