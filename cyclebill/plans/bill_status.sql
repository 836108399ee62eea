-- Status of every bill at 2025-03-10.
WITH pay AS (
  SELECT bill_id, payment_date, amount FROM payments
  WHERE upper(trim(payment_status)) = 'SUCCESS' AND amount > 0
), b AS (
  SELECT b.*, CAST(b.due_date + COALESCE(c.grace_days, 2) AS DATE) AS deadline
  FROM bills b LEFT JOIN cards c ON b.card_id = c.card_id
), pos AS (
  SELECT b.*,
    CAST(COALESCE((SELECT SUM(amount) FROM pay p WHERE p.bill_id = b.bill_id AND p.payment_date <= DATE '2025-03-10'), 0) AS DECIMAL(10,2)) AS paid_amount,
    CAST(COALESCE((SELECT SUM(amount) FROM pay p WHERE p.bill_id = b.bill_id AND p.payment_date <= b.deadline), 0) AS DECIMAL(10,2)) AS paid_by_deadline
  FROM b
), od AS (
  SELECT *, DATE '2025-03-10' > deadline AND paid_by_deadline < LEAST(minimum_due, total_amount) AS overdue,
         CAST(GREATEST(total_amount - paid_by_deadline, 0) AS DECIMAL(10,2)) AS unpaid_at_deadline,
         CAST(GREATEST(total_amount - paid_amount, 0) AS DECIMAL(10,2)) AS remaining
  FROM pos
)
SELECT bill_id, paid_amount,
  CASE WHEN paid_amount >= total_amount THEN 'PAID' WHEN overdue THEN 'OVERDUE'
       WHEN paid_amount >= minimum_due THEN 'MIN_PAID' WHEN paid_amount > 0 THEN 'PARTIAL'
       ELSE 'GENERATED' END AS bill_status
FROM od
