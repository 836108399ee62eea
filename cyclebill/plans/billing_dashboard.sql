-- Monthly sums over the serviced bills.
SELECT CAST(date_trunc('month', b.bill_date) AS DATE) AS bill_month,
       COALESCE(upper(trim(c.card_status)), 'UNKNOWN') AS card_status,
       COUNT(*) AS bills, SUM(b.total_amount) AS billed_amount, SUM(s.paid_amount) AS collected_amount,
       SUM(s.remaining_amount) AS outstanding_amount, COALESCE(SUM(s.late_fee), 0) AS late_fees,
       SUM(s.interest) AS interest, COUNT(*) FILTER (s.bill_status = 'OVERDUE') AS bills_overdue,
       COALESCE(SUM(s.remaining_amount) FILTER (s.bill_status = 'OVERDUE'), 0) AS amount_overdue
FROM {{service_bills}} s JOIN bills b USING (bill_id) LEFT JOIN cards c ON c.card_id = b.card_id
GROUP BY ALL
