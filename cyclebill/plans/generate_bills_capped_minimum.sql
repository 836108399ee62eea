-- The bills of the range with the minimum due lowered to the total.
SELECT * REPLACE (LEAST(minimum_due, total_amount) AS minimum_due) FROM {{generate_bills_range}}
