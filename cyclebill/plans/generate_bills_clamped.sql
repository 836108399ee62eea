-- Clamped, start-exclusive bills for run dates 2025-05-01..2025-06-30: a card
-- with billing_day d closes on min(d, last day) each month; its cycle starts
-- the day after the previous month's close.
WITH run AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-05-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) g(r)
), cyc AS (
  SELECT c.card_id, c.due_days,
         CAST(date_trunc('month', r.run_date) - INTERVAL 1 MONTH
              + (LEAST(c.billing_day, day(last_day(date_trunc('month', r.run_date) - INTERVAL 1 MONTH))) ) * INTERVAL 1 DAY
              AS DATE) AS s,
         r.run_date AS e
  FROM cards c JOIN run r
    ON c.billing_day BETWEEN 1 AND 31
   AND LEAST(c.billing_day, day(last_day(r.run_date))) = day(r.run_date)
), txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount, txn_type
  FROM card_txns WHERE amount > 0
), agg AS (
  SELECT y.card_id, y.s, y.e, y.due_days, SUM(t.amount) AS total,
         SUM(CASE WHEN t.txn_type = 'cash_withdrawal' THEN t.amount * 0.02 ELSE 0 END) AS fees
  FROM txn t JOIN cyc y ON t.card_id = y.card_id AND t.txn_date BETWEEN y.s AND y.e
  GROUP BY y.card_id, y.s, y.e, y.due_days
)
SELECT card_id, s AS billing_start_date, e AS billing_end_date, e AS bill_date,
       CAST(e + due_days AS DATE) AS due_date,
       CASE WHEN total <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS total_amount,
       CASE WHEN total <= 99999999.99
            THEN CAST(GREATEST(ROUND(total * 0.05, 2), 200.00) AS DECIMAL(10,2)) END AS minimum_due,
       CASE WHEN total <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS remaining_amount,
       CAST(0 AS DECIMAL(10,2)) AS late_fee, CAST(0 AS DECIMAL(10,2)) AS interest,
       CAST(ROUND(fees, 2) AS DECIMAL(10,2)) AS total_charges,
       'GENERATED' AS bill_status
FROM agg
