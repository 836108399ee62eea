-- Every payment's outcome, and its share of the bill in payment order.
WITH decided AS (
  SELECT p.*, b.total_amount,
         CASE WHEN b.bill_id IS NULL THEN 'unknown_bill'
              WHEN p.amount <= 0 THEN 'amount_not_positive'
              WHEN p.payment_status IS NULL OR upper(trim(p.payment_status)) <> 'SUCCESS' THEN 'not_collected'
              ELSE 'applied' END AS outcome
  FROM payments p LEFT JOIN bills b ON b.bill_id = p.bill_id
), earlier AS (
  SELECT *, COALESCE((SELECT SUM(e.amount) FROM decided e
                      WHERE e.bill_id = d.bill_id AND e.outcome = 'applied'
                        AND (e.payment_date, e.payment_id) < (d.payment_date, d.payment_id)), 0) AS paid
  FROM decided d
), split AS (
  SELECT *, CASE WHEN outcome = 'applied' THEN LEAST(amount, GREATEST(total_amount - paid, 0)) ELSE 0 END AS applied_amount
  FROM earlier
)
SELECT payment_id, bill_id, outcome, applied_amount,
       CASE WHEN outcome = 'applied' THEN amount - applied_amount ELSE 0 END AS surplus_amount
FROM split
