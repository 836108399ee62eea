-- Every bill serviced at 2025-03-10 with a 36% annual rate.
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
), s AS (
  SELECT od.*, CAST(GREATEST(date_diff('day', due_date, DATE '2025-03-10'), 0) AS INTEGER) AS days
  FROM od
)
SELECT s.bill_id, s.paid_amount, s.remaining AS remaining_amount,
  CAST(CASE WHEN s.overdue THEN f.fee ELSE 0 END AS DECIMAL(10,2)) AS late_fee,
  CAST(ROUND(CAST(s.remaining AS DECIMAL(38,10)) * 0.36 * s.days / 365, 2) AS DECIMAL(10,2)) AS interest,
  CASE WHEN s.paid_amount >= s.total_amount THEN 'PAID' WHEN s.overdue THEN 'OVERDUE'
       WHEN s.paid_amount >= s.minimum_due THEN 'MIN_PAID' WHEN s.paid_amount > 0 THEN 'PARTIAL'
       ELSE 'GENERATED' END AS bill_status
FROM s LEFT JOIN late_fee_config f
  ON s.unpaid_at_deadline >= f.min_amount AND (f.max_amount IS NULL OR s.unpaid_at_deadline < f.max_amount)
