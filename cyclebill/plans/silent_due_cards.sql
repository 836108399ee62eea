-- Cards due on 2025-06-15 with no counted transaction in 2025-05-15..2025-06-15.
SELECT card_id, customer_id, card_status FROM cards c
WHERE billing_day = 15 AND NOT EXISTS (
  SELECT 1 FROM card_txns t WHERE t.card_id = c.card_id AND t.amount > 0
     AND t.txn_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-15')
