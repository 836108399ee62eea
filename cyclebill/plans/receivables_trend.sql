-- Every bill looked at anew on every day from 2024-09-01 to 2025-03-10.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-03-10', INTERVAL 1 DAY) g(d)
), pay AS (
  SELECT bill_id, payment_date, SUM(amount) AS amount FROM payments
  WHERE upper(trim(payment_status)) = 'SUCCESS' AND amount > 0 GROUP BY ALL
), b AS (
  SELECT b.bill_id, b.bill_date, b.total_amount, b.minimum_due, CAST(b.due_date + COALESCE(c.grace_days, 2) AS DATE) AS deadline
  FROM bills b LEFT JOIN cards c ON c.card_id = b.card_id
), state AS (
  SELECT d.day, b.bill_id, b.total_amount, b.minimum_due, b.deadline,
         COALESCE(SUM(p.amount) FILTER (p.payment_date <= d.day), 0) AS paid,
         COALESCE(SUM(p.amount) FILTER (p.payment_date <= b.deadline), 0) AS in_time
  FROM days d JOIN b ON b.bill_date <= d.day LEFT JOIN pay p ON p.bill_id = b.bill_id
  GROUP BY ALL
), owed AS (
  SELECT day, GREATEST(total_amount - paid, 0) AS remaining,
         paid < total_amount AND day > deadline AND in_time < LEAST(minimum_due, total_amount) AS overdue
  FROM state
)
SELECT d.day, COUNT(*) FILTER (remaining > 0) AS open_bills, COALESCE(SUM(remaining), 0) AS outstanding_amount,
       COUNT(*) FILTER (overdue) AS overdue_bills, COALESCE(SUM(remaining) FILTER (overdue), 0) AS overdue_amount
FROM days d LEFT JOIN owed o ON o.day = d.day GROUP BY d.day
