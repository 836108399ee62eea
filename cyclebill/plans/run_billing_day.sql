-- Rows each output of the 2025-02-15 billing day holds after a first run.
WITH d AS (SELECT * FROM {{store_bills}} s),
due AS (SELECT * FROM cards WHERE billing_day = 15),
stmts AS (
  SELECT d.bill_id FROM d JOIN due c ON d.card_id = c.card_id
  JOIN customers cu ON c.customer_id = cu.customer_id
  WHERE d.outcome IN ('inserted', 'existing')
)
SELECT 'snapshot_cards' AS output, COUNT(*) AS row_count FROM due
UNION ALL SELECT 'snapshot_customers', COUNT(*) FROM customers
  WHERE customer_id IN (SELECT customer_id FROM due)
UNION ALL SELECT 'snapshot_transactions', COUNT(*) FROM card_txns
  WHERE card_id IN (SELECT card_id FROM due)
UNION ALL SELECT 'bills_inserted', COUNT(*) FROM d WHERE outcome = 'inserted'
UNION ALL SELECT 'bills_rejected', COUNT(*) FROM d WHERE outcome = 'rejected'
UNION ALL SELECT 'bill_lines', COUNT(*) FROM {{link_bill_lines}} l
UNION ALL SELECT 'statements', COUNT(*) FROM stmts
UNION ALL SELECT 'outbox', COUNT(*) FROM stmts
