-- Bills inserted by daily runs over May 2025: valid range bills of the month
-- whose cycle is not stored, numbered after the stored ids by (bill_date, card_id).
WITH run AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-05-01', TIMESTAMP '2025-05-31', INTERVAL 1 DAY) g(r)
), cyc AS (
  SELECT c.card_id, c.due_days, CAST(r.run_date - INTERVAL 1 MONTH AS DATE) AS s, r.run_date AS e
  FROM cards c JOIN run r ON c.billing_day = day(r.run_date)
), txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount, txn_type FROM card_txns WHERE amount > 0
), agg AS (
  SELECT y.card_id, y.s, y.e, y.due_days, SUM(t.amount) AS total,
         SUM(CASE WHEN t.txn_type = 'cash_withdrawal' THEN t.amount * 0.02 ELSE 0 END) AS fees
  FROM txn t JOIN cyc y ON t.card_id = y.card_id AND t.txn_date BETWEEN y.s AND y.e
  GROUP BY y.card_id, y.s, y.e, y.due_days
), b AS (
  SELECT card_id, s AS billing_start_date, e AS billing_end_date, e AS bill_date,
         CAST(e + due_days AS DATE) AS due_date,
         CASE WHEN total <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS total_amount,
         CASE WHEN total <= 99999999.99
              THEN CAST(GREATEST(ROUND(total * 0.05, 2), 200.00) AS DECIMAL(10,2)) END AS minimum_due,
         CAST(ROUND(fees, 2) AS DECIMAL(10,2)) AS total_charges
  FROM agg
), v AS (
  SELECT * FROM b WHERE total_amount IS NOT NULL AND total_amount >= minimum_due
    AND NOT EXISTS (SELECT 1 FROM bills s WHERE s.card_id = b.card_id
                    AND s.billing_start_date = b.billing_start_date AND s.billing_end_date = b.billing_end_date)
)
SELECT (SELECT MAX(bill_id) FROM bills) + ROW_NUMBER() OVER (ORDER BY bill_date, card_id) AS bill_id,
       card_id, billing_start_date, billing_end_date, bill_date, due_date, total_amount, minimum_due,
       total_charges
FROM v
