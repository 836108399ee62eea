-- Lines of the inserted and existing bills of 2025-02-15, numbered by (bill_id, txn_id).
WITH d AS (SELECT * FROM {{store_bills}} s WHERE outcome IN ('inserted', 'existing')),
txn AS (SELECT DISTINCT txn_id, card_id, txn_date, amount FROM card_txns WHERE amount > 0),
l AS (
  SELECT d.bill_id, t.txn_id, t.amount FROM d JOIN txn t ON t.card_id = d.card_id
   AND t.txn_date BETWEEN d.billing_start_date AND d.billing_end_date
)
SELECT ROW_NUMBER() OVER (ORDER BY bill_id, txn_id) AS bill_txn_id, bill_id, txn_id, amount FROM l
