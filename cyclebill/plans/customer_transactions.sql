-- Every transaction, once per txn_id, with its card holder.
SELECT DISTINCT cu.customer_id, cu.full_name, c.card_id, t.txn_id, t.amount
FROM card_txns t JOIN cards c ON t.card_id = c.card_id
JOIN customers cu ON c.customer_id = cu.customer_id
