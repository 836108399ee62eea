-- Rows per billing table.
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'cards', COUNT(*) FROM cards
UNION ALL SELECT 'card_txns', COUNT(*) FROM card_txns
UNION ALL SELECT 'bills', COUNT(*) FROM bills
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'late_fee_config', COUNT(*) FROM late_fee_config
