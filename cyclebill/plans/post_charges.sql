-- Non-zero late fees and interest of the serviced bills, numbered by (bill_id, charge_type).
WITH c AS (
  SELECT bill_id, 'late_fee' AS charge_type, late_fee AS amount FROM {{service_bills}} a WHERE late_fee <> 0
  UNION ALL
  SELECT bill_id, 'interest', interest FROM {{service_bills}} b WHERE interest <> 0
)
SELECT ROW_NUMBER() OVER (ORDER BY bill_id, charge_type) AS charge_id, bill_id, charge_type, amount,
       DATE '2025-03-10' AS applied_date
FROM c
