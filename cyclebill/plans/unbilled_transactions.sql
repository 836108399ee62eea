-- Counted transactions up to 2026-05-31 that no strict cycle closing in
-- 2025-01-01..2026-06-30 covers.
WITH run AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) g(r)
), cyc AS (
  SELECT c.card_id, CAST(r.run_date - INTERVAL 1 MONTH AS DATE) AS s, r.run_date AS e
  FROM cards c JOIN run r ON c.billing_day = day(r.run_date)
), txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date FROM card_txns
  WHERE amount > 0 AND txn_date <= DATE '2026-05-31'
    AND card_id IN (SELECT card_id FROM cards)
)
SELECT t.txn_id, t.card_id, t.txn_date FROM txn t
WHERE NOT EXISTS (SELECT 1 FROM cyc y WHERE y.card_id = t.card_id AND t.txn_date BETWEEN y.s AND y.e)
