-- Line number, page and y of each statement line.
WITH txn AS (
  SELECT DISTINCT txn_id, card_id, txn_date, txn_type, amount FROM card_txns WHERE amount > 0
), l AS (
  SELECT b.bill_id, t.txn_id, t.txn_type, t.amount
  FROM bills b JOIN txn t ON t.card_id = b.card_id
   AND t.txn_date BETWEEN b.billing_start_date AND b.billing_end_date
), n AS (
  SELECT bill_id, txn_id, CAST(ROW_NUMBER() OVER (PARTITION BY bill_id ORDER BY txn_id) AS INTEGER) AS line_no FROM l
)
SELECT bill_id, txn_id, line_no,
       CAST(CASE WHEN line_no <= 28 THEN 1 ELSE 2 + (line_no - 29) // 45 END AS INTEGER) AS page_no,
       CAST(CASE WHEN line_no <= 28 THEN 490 - 15 * (line_no - 1) ELSE 750 - 15 * ((line_no - 29) % 45) END AS INTEGER) AS y
FROM n
