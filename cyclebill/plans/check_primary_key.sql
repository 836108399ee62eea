-- Primary keys that are NULL or repeated.
SELECT 'customers' AS table_name, 'primary_key' AS rule, COALESCE(CAST(customer_id AS VARCHAR), 'NULL') AS row_key, COUNT(*) AS occurrences
  FROM customers GROUP BY customer_id HAVING COUNT(*) >= 2 OR customer_id IS NULL
UNION ALL SELECT 'cards', 'primary_key', COALESCE(CAST(card_id AS VARCHAR), 'NULL'), COUNT(*)
  FROM cards GROUP BY card_id HAVING COUNT(*) >= 2 OR card_id IS NULL
UNION ALL SELECT 'card_txns', 'primary_key', COALESCE(CAST(txn_id AS VARCHAR), 'NULL'), COUNT(*)
  FROM card_txns GROUP BY txn_id HAVING COUNT(*) >= 2 OR txn_id IS NULL
UNION ALL SELECT 'bills', 'primary_key', COALESCE(CAST(bill_id AS VARCHAR), 'NULL'), COUNT(*)
  FROM bills GROUP BY bill_id HAVING COUNT(*) >= 2 OR bill_id IS NULL
UNION ALL SELECT 'payments', 'primary_key', COALESCE(CAST(payment_id AS VARCHAR), 'NULL'), COUNT(*)
  FROM payments GROUP BY payment_id HAVING COUNT(*) >= 2 OR payment_id IS NULL
