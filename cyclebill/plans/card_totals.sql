-- Exact sums per strict cycle closing in 2025-05-01..2025-06-30.
WITH run AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-05-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) g(r)
), cyc AS (
  SELECT c.card_id, CAST(r.run_date - INTERVAL 1 MONTH AS DATE) AS s, r.run_date AS e
  FROM cards c JOIN run r ON c.billing_day = day(r.run_date)
), txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount, txn_type FROM card_txns WHERE amount > 0
)
SELECT y.card_id, y.s AS billing_start_date, y.e AS billing_end_date,
       CAST(SUM(t.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(CASE WHEN t.txn_type = 'cash_withdrawal' THEN t.amount * 0.02 ELSE 0 END) AS DECIMAL(22,4)) AS cash_fee_total,
       COUNT(*) AS txn_count
FROM txn t JOIN cyc y ON t.card_id = y.card_id AND t.txn_date BETWEEN y.s AND y.e
GROUP BY y.card_id, y.s, y.e
