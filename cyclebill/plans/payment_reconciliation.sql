-- Payments with an issue against the stored bills.
WITH j AS (
  SELECT p.*, EXISTS (SELECT 1 FROM bills b WHERE b.bill_id = p.bill_id) AS bill_exists,
         EXISTS (SELECT 1 FROM bills b WHERE b.bill_id = p.bill_id AND b.card_id = p.card_id) AS card_ok,
         (SELECT MIN(bill_date) FROM bills b WHERE b.bill_id = p.bill_id) AS bill_date
  FROM payments p
)
SELECT DISTINCT payment_id, issue FROM (
  SELECT payment_id, 'unknown_bill' AS issue FROM j WHERE NOT bill_exists
  UNION ALL SELECT payment_id, 'card_mismatch' FROM j WHERE bill_exists AND NOT card_ok
  UNION ALL SELECT payment_id, 'amount_not_positive' FROM j WHERE amount <= 0
  UNION ALL SELECT payment_id, 'unknown_status' FROM j
    WHERE payment_status IS NULL OR upper(trim(payment_status)) NOT IN ('SUCCESS', 'FAILED', 'PENDING')
  UNION ALL SELECT payment_id, 'paid_before_bill' FROM j WHERE bill_exists AND payment_date < bill_date
)
