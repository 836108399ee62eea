-- Text values longer than the declared length, in characters.
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'full_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(length(full_name) AS INTEGER) AS length FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'customers', 'email', CAST(customer_id AS VARCHAR), length(email) FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'cards', 'card_status', CAST(card_id AS VARCHAR), length(card_status) FROM cards WHERE length(card_status) > 20
  UNION ALL SELECT 'card_txns', 'txn_type', CAST(txn_id AS VARCHAR), length(txn_type) FROM card_txns WHERE length(txn_type) > 50
  UNION ALL SELECT 'card_txns', 'description', CAST(txn_id AS VARCHAR), length(description) FROM card_txns WHERE length(description) > 255
  UNION ALL SELECT 'bills', 'bill_status', CAST(bill_id AS VARCHAR), length(bill_status) FROM bills WHERE length(bill_status) > 20
  UNION ALL SELECT 'payments', 'payment_status', CAST(payment_id AS VARCHAR), length(payment_status) FROM payments WHERE length(payment_status) > 20
  UNION ALL SELECT 'payments', 'txn_reference', CAST(payment_id AS VARCHAR), length(txn_reference) FROM payments WHERE length(txn_reference) > 100
)
