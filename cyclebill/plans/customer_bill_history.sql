-- Stored bills per customer of the card.
SELECT cu.customer_id, COUNT(*) AS bills, CAST(SUM(b.total_amount) AS DECIMAL(20,2)) AS total_billed,
       MIN(b.bill_date) AS first_bill_date, MAX(b.bill_date) AS last_bill_date
FROM bills b JOIN cards c ON b.card_id = c.card_id
JOIN customers cu ON c.customer_id = cu.customer_id
GROUP BY cu.customer_id
