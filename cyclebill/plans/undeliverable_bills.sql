-- Bills that cannot be mailed, with the first reason.
SELECT bill_id, reason FROM (
  SELECT b.bill_id,
    CASE WHEN c.card_id IS NULL THEN 'no_card'
         WHEN cu.customer_id IS NULL THEN 'no_customer'
         WHEN cu.email IS NULL OR trim(cu.email) = '' THEN 'no_email' END AS reason
  FROM bills b LEFT JOIN cards c ON b.card_id = c.card_id
  LEFT JOIN customers cu ON c.customer_id = cu.customer_id
) WHERE reason IS NOT NULL
