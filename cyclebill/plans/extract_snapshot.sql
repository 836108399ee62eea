-- Rows written per snapshot entity for 2025-06-15.
WITH due AS (SELECT * FROM cards WHERE billing_day = 15)
SELECT 'cards' AS entity, COUNT(*) AS row_count FROM due
UNION ALL SELECT 'customers', COUNT(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM due)
UNION ALL SELECT 'transactions', COUNT(*) FROM card_txns WHERE card_id IN (SELECT card_id FROM due)
