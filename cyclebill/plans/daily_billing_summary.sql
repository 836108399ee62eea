-- Per bill date of the 2025-05-01..2025-06-30 range bills.
SELECT bill_date, COUNT(*) AS bills,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(minimum_due) AS DECIMAL(20,2)) AS minimum_due,
       CAST(SUM(total_charges) AS DECIMAL(20,2)) AS total_charges,
       COUNT(*) FILTER (WHERE minimum_due = 200.00) AS bills_at_floor,
       COUNT(*) FILTER (WHERE total_amount < 200.00) AS bills_below_floor
FROM {{generate_bills_range}} b
GROUP BY bill_date
