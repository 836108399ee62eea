-- Bills closing on 2025-02-15 (cycle 2025-01-15..2025-02-15).
WITH due AS (
  SELECT card_id, due_days FROM cards WHERE billing_day = 15
), txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, amount, txn_type
  FROM card_txns WHERE amount > 0
), agg AS (
  SELECT t.card_id, d.due_days, SUM(t.amount) AS total,
         SUM(CASE WHEN t.txn_type = 'cash_withdrawal' THEN t.amount * 0.02 ELSE 0 END) AS fees
  FROM txn t JOIN due d ON t.card_id = d.card_id
  WHERE t.txn_date BETWEEN DATE '2025-01-15' AND DATE '2025-02-15'
  GROUP BY t.card_id, d.due_days
)
SELECT card_id,
       DATE '2025-01-15' AS billing_start_date, DATE '2025-02-15' AS billing_end_date,
       DATE '2025-02-15' AS bill_date,
       CAST(DATE '2025-02-15' + due_days AS DATE) AS due_date,
       CASE WHEN total <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS total_amount,
       CASE WHEN total <= 99999999.99
            THEN CAST(GREATEST(ROUND(total * 0.05, 2), 200.00) AS DECIMAL(10,2)) END AS minimum_due,
       CASE WHEN total <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS remaining_amount,
       CAST(0 AS DECIMAL(10,2)) AS late_fee, CAST(0 AS DECIMAL(10,2)) AS interest,
       CAST(ROUND(fees, 2) AS DECIMAL(10,2)) AS total_charges,
       'GENERATED' AS bill_status
FROM agg
