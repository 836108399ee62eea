-- Twenty cards with the largest billed totals over the range bills.
WITH pc AS (
  SELECT card_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS billed_total, COUNT(*) AS bills
  FROM {{generate_bills_range}} b WHERE total_amount IS NOT NULL GROUP BY card_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY billed_total DESC, card_id) AS INTEGER) AS rank,
       card_id, billed_total, bills
FROM pc QUALIFY ROW_NUMBER() OVER (ORDER BY billed_total DESC, card_id) <= 20
