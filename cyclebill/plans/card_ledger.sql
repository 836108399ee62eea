-- Bills, payments and charges of each card up to 2025-03-10, with a running balance.
WITH entries AS (
  SELECT card_id, bill_date AS entry_date, 1 AS place, 'bill' AS entry_type, bill_id, CAST(NULL AS BIGINT) AS payment_id, total_amount AS amount
  FROM bills WHERE bill_date <= DATE '2025-03-10'
  UNION ALL
  SELECT b.card_id, p.payment_date, 2, 'payment', p.bill_id, p.payment_id, -p.amount
  FROM {{process_payments}} s JOIN payments p ON p.payment_id = s.payment_id JOIN bills b ON b.bill_id = p.bill_id
  WHERE s.outcome = 'applied' AND p.payment_date <= DATE '2025-03-10'
  UNION ALL
  SELECT b.card_id, c.applied_date, CASE c.charge_type WHEN 'late_fee' THEN 3 ELSE 4 END, c.charge_type, c.bill_id, NULL, c.amount
  FROM {{post_charges}} c JOIN bills b ON b.bill_id = c.bill_id
)
SELECT card_id, ROW_NUMBER() OVER w AS entry_no, entry_date, entry_type, bill_id, payment_id, amount,
       SUM(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
FROM entries WINDOW w AS (PARTITION BY card_id ORDER BY entry_date, place, bill_id, payment_id)
