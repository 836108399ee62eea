-- Simple interest at 36% a year on the remaining amount for the days past due at 2025-03-10.
WITH r AS (SELECT * FROM {{apply_payments}} a),
d AS (
  SELECT b.bill_id, CAST(GREATEST(date_diff('day', b.due_date, DATE '2025-03-10'), 0) AS INTEGER) AS days_past_due,
         r.remaining_amount
  FROM bills b JOIN r ON b.bill_id = r.bill_id
)
SELECT bill_id, days_past_due,
       CAST(ROUND(CAST(remaining_amount AS DECIMAL(38,10)) * 0.36 * days_past_due / 365, 2) AS DECIMAL(10,2)) AS interest
FROM d
