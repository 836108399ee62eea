-- Twelve labelled header lines per statement.
WITH h AS (
SELECT b.bill_id, b.card_id, c.customer_id, cu.full_name, cu.email, b.bill_date, b.due_date,
       b.total_amount, b.minimum_due, b.late_fee, b.total_charges, b.remaining_amount
FROM bills b JOIN cards c ON b.card_id = c.card_id JOIN customers cu ON c.customer_id = cu.customer_id
)
SELECT bill_id, position, section, text FROM (
  SELECT bill_id, 1 AS position, 'CUSTOMER DETAILS' AS section, 'Name: ' || COALESCE(full_name, 'N/A') AS text FROM h
  UNION ALL SELECT bill_id, 2, 'CUSTOMER DETAILS', 'Email: ' || COALESCE(email, 'N/A') FROM h
  UNION ALL SELECT bill_id, 3, 'CUSTOMER DETAILS', 'Customer ID: ' || COALESCE(CAST(customer_id AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 4, 'CUSTOMER DETAILS', 'Mobile: N/A' FROM h
  UNION ALL SELECT bill_id, 5, 'CARD DETAILS', 'Card ID: ' || COALESCE(CAST(card_id AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 6, 'CARD DETAILS', 'Bill Date: ' || COALESCE(strftime(bill_date, '%Y-%m-%d'), 'N/A') FROM h
  UNION ALL SELECT bill_id, 7, 'CARD DETAILS', 'Due Date: ' || COALESCE(strftime(due_date, '%Y-%m-%d'), 'N/A') FROM h
  UNION ALL SELECT bill_id, 8, 'BILL SUMMARY', 'Total Amount: ' || COALESCE(CAST(total_amount AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 9, 'BILL SUMMARY', 'Minimum Due: ' || COALESCE(CAST(minimum_due AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 10, 'BILL SUMMARY', 'Late Fee: ' || COALESCE(CAST(late_fee AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 11, 'BILL SUMMARY', 'Total Charges: ' || COALESCE(CAST(total_charges AS VARCHAR), 'N/A') FROM h
  UNION ALL SELECT bill_id, 12, 'BILL SUMMARY', 'Remaining: ' || COALESCE(CAST(remaining_amount AS VARCHAR), 'N/A') FROM h
)
