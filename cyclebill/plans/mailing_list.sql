-- One recipient row per bill with card and holder.
SELECT b.bill_id, b.card_id, cu.full_name, cu.email,
       'bill_' || CAST(b.bill_id AS VARCHAR) || '_' || CAST(b.card_id AS VARCHAR) || '.pdf' AS file_name
FROM bills b JOIN cards c ON b.card_id = c.card_id JOIN customers cu ON c.customer_id = cu.customer_id
