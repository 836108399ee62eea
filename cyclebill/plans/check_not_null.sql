-- NULLs in required columns.
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', 'not_null:full_name', CAST(customer_id AS VARCHAR) FROM customers WHERE full_name IS NULL
  UNION ALL SELECT 'cards', 'not_null:card_id', CAST(card_id AS VARCHAR) FROM cards WHERE card_id IS NULL
  UNION ALL SELECT 'cards', 'not_null:customer_id', CAST(card_id AS VARCHAR) FROM cards WHERE customer_id IS NULL
  UNION ALL SELECT 'cards', 'not_null:billing_day', CAST(card_id AS VARCHAR) FROM cards WHERE billing_day IS NULL
  UNION ALL SELECT 'cards', 'not_null:due_days', CAST(card_id AS VARCHAR) FROM cards WHERE due_days IS NULL
  UNION ALL SELECT 'card_txns', 'not_null:txn_id', CAST(txn_id AS VARCHAR) FROM card_txns WHERE txn_id IS NULL
  UNION ALL SELECT 'card_txns', 'not_null:card_id', CAST(txn_id AS VARCHAR) FROM card_txns WHERE card_id IS NULL
  UNION ALL SELECT 'card_txns', 'not_null:txn_date', CAST(txn_id AS VARCHAR) FROM card_txns WHERE txn_date IS NULL
  UNION ALL SELECT 'card_txns', 'not_null:amount', CAST(txn_id AS VARCHAR) FROM card_txns WHERE amount IS NULL
  UNION ALL SELECT 'bills', 'not_null:bill_id', CAST(bill_id AS VARCHAR) FROM bills WHERE bill_id IS NULL
  UNION ALL SELECT 'bills', 'not_null:card_id', CAST(bill_id AS VARCHAR) FROM bills WHERE card_id IS NULL
  UNION ALL SELECT 'bills', 'not_null:billing_start_date', CAST(bill_id AS VARCHAR) FROM bills WHERE billing_start_date IS NULL
  UNION ALL SELECT 'bills', 'not_null:billing_end_date', CAST(bill_id AS VARCHAR) FROM bills WHERE billing_end_date IS NULL
  UNION ALL SELECT 'bills', 'not_null:bill_date', CAST(bill_id AS VARCHAR) FROM bills WHERE bill_date IS NULL
  UNION ALL SELECT 'bills', 'not_null:due_date', CAST(bill_id AS VARCHAR) FROM bills WHERE due_date IS NULL
  UNION ALL SELECT 'bills', 'not_null:total_amount', CAST(bill_id AS VARCHAR) FROM bills WHERE total_amount IS NULL
  UNION ALL SELECT 'bills', 'not_null:minimum_due', CAST(bill_id AS VARCHAR) FROM bills WHERE minimum_due IS NULL
  UNION ALL SELECT 'bills', 'not_null:bill_status', CAST(bill_id AS VARCHAR) FROM bills WHERE bill_status IS NULL
  UNION ALL SELECT 'payments', 'not_null:payment_id', CAST(payment_id AS VARCHAR) FROM payments WHERE payment_id IS NULL
  UNION ALL SELECT 'payments', 'not_null:card_id', CAST(payment_id AS VARCHAR) FROM payments WHERE card_id IS NULL
  UNION ALL SELECT 'payments', 'not_null:bill_id', CAST(payment_id AS VARCHAR) FROM payments WHERE bill_id IS NULL
  UNION ALL SELECT 'payments', 'not_null:payment_date', CAST(payment_id AS VARCHAR) FROM payments WHERE payment_date IS NULL
  UNION ALL SELECT 'payments', 'not_null:amount', CAST(payment_id AS VARCHAR) FROM payments WHERE amount IS NULL
)
