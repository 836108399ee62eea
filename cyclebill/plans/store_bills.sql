-- Decisions for the bills closing on 2025-02-15 against the stored bills.
WITH c AS (SELECT * FROM {{_bills_closing_feb15}} g),
k AS (
  SELECT card_id, billing_start_date, billing_end_date, MIN(bill_id) AS stored_id
  FROM bills GROUP BY ALL
), d AS (
  SELECT c.*, k.stored_id,
    CASE WHEN k.stored_id IS NOT NULL THEN 'existing'
         WHEN c.total_amount IS NULL OR c.total_amount < c.minimum_due THEN 'rejected'
         ELSE 'inserted' END AS outcome
  FROM c LEFT JOIN k USING (card_id, billing_start_date, billing_end_date)
)
SELECT card_id, billing_start_date, billing_end_date,
  CASE WHEN outcome = 'existing' THEN stored_id
       WHEN outcome = 'inserted' THEN (SELECT MAX(bill_id) FROM bills)
            + ROW_NUMBER() OVER (PARTITION BY outcome = 'inserted' ORDER BY card_id) END AS bill_id,
  outcome,
  CASE WHEN outcome = 'rejected' THEN list_filter([
         CASE WHEN total_amount IS NULL THEN 'total_does_not_fit' END,
         CASE WHEN total_amount < minimum_due THEN 'total_below_minimum' END], lambda x: x IS NOT NULL)
       ELSE [] END AS reasons
FROM d
