-- Counted transactions of cards due on 2025-06-15 inside 2025-05-15..2025-06-15.
WITH txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount, txn_type FROM card_txns WHERE amount > 0
)
SELECT t.card_id, DATE '2025-05-15' AS billing_start_date, DATE '2025-06-15' AS billing_end_date,
       t.txn_id, t.txn_date, t.amount, t.txn_type,
       CAST(CASE WHEN t.txn_type = 'cash_withdrawal' THEN t.amount * 0.02 ELSE 0 END AS DECIMAL(12,4)) AS cash_fee
FROM txn t JOIN cards c ON t.card_id = c.card_id
WHERE c.billing_day = 15 AND t.txn_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-15'
