-- Child rows whose non-NULL reference has no parent.
SELECT DISTINCT 'cards' AS table_name, 'fk:customer_id' AS rule, CAST(card_id AS VARCHAR) AS row_key FROM cards
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION SELECT DISTINCT 'card_txns', 'fk:card_id', CAST(txn_id AS VARCHAR) FROM card_txns
  WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
UNION SELECT DISTINCT 'bills', 'fk:card_id', CAST(bill_id AS VARCHAR) FROM bills
  WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
UNION SELECT DISTINCT 'payments', 'fk:card_id', CAST(payment_id AS VARCHAR) FROM payments
  WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
UNION SELECT DISTINCT 'payments', 'fk:bill_id', CAST(payment_id AS VARCHAR) FROM payments
  WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM bills WHERE bill_id IS NOT NULL)
