-- References collected successfully two or more times.
SELECT txn_reference, COUNT(*) AS payment_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
       list_sort(list(payment_id)) AS payment_ids
FROM payments
WHERE txn_reference IS NOT NULL AND upper(trim(payment_status)) = 'SUCCESS' AND amount > 0
GROUP BY txn_reference HAVING COUNT(*) >= 2
