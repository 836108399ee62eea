-- First transaction, in order of id, at which a clamped cycle's spending exceeds the card's limit.
WITH txn AS (
  SELECT DISTINCT t.txn_id, t.card_id, t.txn_date, t.amount, c.billing_day AS d, c.credit_limit,
         date_trunc('month', t.txn_date) AS m
  FROM card_txns t JOIN cards c ON c.card_id = t.card_id
  WHERE t.amount > 0 AND c.billing_day BETWEEN 1 AND 31
), closing AS (
  SELECT *, CASE WHEN day(txn_date) <= LEAST(d, day(last_day(m))) THEN m ELSE m + INTERVAL 1 MONTH END AS e
  FROM txn
), cyc AS (
  SELECT txn_id, card_id, amount, credit_limit,
         CAST(e - INTERVAL 1 MONTH + LEAST(d, day(last_day(e - INTERVAL 1 MONTH))) * INTERVAL 1 DAY AS DATE) AS billing_start_date,
         CAST(e + (LEAST(d, day(last_day(e))) - 1) * INTERVAL 1 DAY AS DATE) AS billing_end_date
  FROM closing
), run AS (
  SELECT *, SUM(amount) OVER (PARTITION BY card_id, billing_end_date ORDER BY txn_id) AS spent_amount FROM cyc
)
SELECT card_id, billing_start_date, billing_end_date, txn_id, spent_amount, credit_limit
FROM run WHERE spent_amount > credit_limit AND spent_amount - amount <= credit_limit
