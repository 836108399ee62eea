-- Stored totals of bills dated 2025-01-01..2025-02-28 against counted
-- transactions inside their stored periods.
WITH txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount FROM card_txns WHERE amount > 0
)
SELECT b.bill_id, b.card_id, b.total_amount AS stored_total,
       CAST(COALESCE(SUM(t.amount), 0) AS DECIMAL(20,2)) AS computed_total,
       CAST(b.total_amount - COALESCE(SUM(t.amount), 0) AS DECIMAL(20,2)) AS difference
FROM bills b
LEFT JOIN txn t ON t.card_id = b.card_id
 AND t.txn_date BETWEEN b.billing_start_date AND b.billing_end_date
WHERE b.bill_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-28'
GROUP BY b.bill_id, b.card_id, b.total_amount
