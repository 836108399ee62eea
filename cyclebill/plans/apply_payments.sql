-- Successful payments per bill up to 2025-03-10 and the remaining amount.
WITH pay AS (
  SELECT bill_id, SUM(amount) AS paid FROM payments
  WHERE upper(trim(payment_status)) = 'SUCCESS' AND amount > 0 AND payment_date <= DATE '2025-03-10'
  GROUP BY bill_id
)
SELECT b.bill_id, CAST(COALESCE(p.paid, 0) AS DECIMAL(10,2)) AS paid_amount,
       CAST(GREATEST(b.total_amount - COALESCE(p.paid, 0), 0) AS DECIMAL(10,2)) AS remaining_amount
FROM bills b LEFT JOIN pay p ON b.bill_id = p.bill_id
