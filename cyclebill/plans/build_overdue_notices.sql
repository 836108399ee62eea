-- One reminder per customer with an address and bills overdue at 2025-03-10.
WITH owed AS (
  SELECT c.customer_id, b.bill_id, b.due_date, s.remaining_amount + COALESCE(s.late_fee, 0) + s.interest AS amount
  FROM {{service_bills}} s JOIN bills b ON b.bill_id = s.bill_id JOIN cards c ON c.card_id = b.card_id
  WHERE s.bill_status = 'OVERDUE'
)
SELECT u.customer_id, u.email AS recipient, LIST(o.bill_id ORDER BY o.bill_id) AS bill_ids, SUM(o.amount) AS amount_owed,
       '<html><body><p>Hello '
       || replace(replace(replace(replace(replace(u.full_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
       || ',</p><p>These card bills are past due. The amounts include late fees and interest.</p>'
       || '<table><tr><th>Bill</th><th>Due</th><th>Owed</th></tr>'
       || STRING_AGG('<tr><td>' || o.bill_id || '</td><td>' || strftime(o.due_date, '%Y-%m-%d') || '</td><td>'
                     || CAST(o.amount AS DECIMAL(20,2)) || '</td></tr>', '' ORDER BY o.bill_id)
       || '</table><p>Card Services</p></body></html>' AS body
FROM owed o JOIN customers u ON u.customer_id = o.customer_id
WHERE trim(u.email) <> ''
GROUP BY u.customer_id, u.email, u.full_name
