-- One row per billing cycle, with the payments of all its bills.
WITH cycles AS (
  SELECT card_id, billing_start_date, billing_end_date, MIN(bill_id) AS bill_id,
         list(bill_id ORDER BY bill_id) AS ids
  FROM bills GROUP BY ALL
), paid AS (
  SELECT c.bill_id, SUM(p.amount) AS amount
  FROM cycles c JOIN payments p ON list_contains(c.ids, p.bill_id)
  WHERE upper(trim(p.payment_status)) = 'SUCCESS' AND p.amount > 0 GROUP BY c.bill_id
)
SELECT c.card_id, c.billing_start_date, c.billing_end_date, c.bill_id, c.ids[2:] AS merged_bill_ids,
       b.total_amount, COALESCE(p.amount, 0) AS paid_amount,
       GREATEST(b.total_amount - COALESCE(p.amount, 0), 0) AS remaining_amount
FROM cycles c JOIN bills b USING (bill_id) LEFT JOIN paid p USING (bill_id)
