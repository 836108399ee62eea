-- Each bill's ordered transaction list (empty when none).
WITH txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, txn_type, amount FROM card_txns WHERE amount > 0
), l AS (
  SELECT b.bill_id, t.txn_id, t.txn_type, t.amount
  FROM bills b JOIN txn t ON t.card_id = b.card_id
   AND t.txn_date BETWEEN b.billing_start_date AND b.billing_end_date
)
SELECT b.bill_id,
       COALESCE((SELECT list(struct_pack(txn_id := l.txn_id, txn_type := l.txn_type, amount := l.amount)
                              ORDER BY l.txn_id) FROM l WHERE l.bill_id = b.bill_id), []) AS items
FROM bills b
