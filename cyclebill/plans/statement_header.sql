-- Each bill with its card and holder.
SELECT b.bill_id, b.card_id, c.customer_id, cu.full_name, cu.email, b.bill_date, b.due_date,
       b.total_amount, b.minimum_due, b.late_fee, b.total_charges, b.remaining_amount
FROM bills b JOIN cards c ON b.card_id = c.card_id JOIN customers cu ON c.customer_id = cu.customer_id
