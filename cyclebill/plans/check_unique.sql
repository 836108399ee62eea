-- Rows in a group of two or more on an alternate key.
WITH e AS (
  SELECT customer_id, lower(rtrim(email, ' ')) AS k,
         COUNT(*) OVER (PARTITION BY lower(rtrim(email, ' '))) AS n FROM customers
), c AS (
  SELECT bill_id, COUNT(*) OVER (PARTITION BY card_id, billing_start_date, billing_end_date) AS n FROM bills
)
SELECT DISTINCT 'customers' AS table_name, 'unique:email' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM e WHERE n >= 2
UNION SELECT DISTINCT 'bills', 'unique:cycle', CAST(bill_id AS VARCHAR) FROM c WHERE n >= 2
