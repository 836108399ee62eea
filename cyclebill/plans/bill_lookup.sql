-- Bills of card 10000000001 dated 2025-02-15 with holder and counted lines.
WITH txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount FROM card_txns WHERE amount > 0
), holder AS (
  SELECT c.card_id, cu.customer_id, cu.full_name
  FROM cards c JOIN customers cu ON c.customer_id = cu.customer_id
)
SELECT b.bill_id, b.card_id, h.customer_id, h.full_name, t.txn_id, t.txn_date, t.amount
FROM bills b
JOIN txn t ON t.card_id = b.card_id AND t.txn_date BETWEEN b.billing_start_date AND b.billing_end_date
LEFT JOIN holder h ON h.card_id = b.card_id
WHERE b.card_id = 10000000001 AND b.bill_date = DATE '2025-02-15'
