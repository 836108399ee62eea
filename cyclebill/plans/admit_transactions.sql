-- One decision per distinct txn_id with sorted reasons.
WITH t AS (SELECT DISTINCT * FROM card_txns),
r AS (
  SELECT t.txn_id, list_sort(list_filter([
    CASE WHEN t.card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL) OR t.card_id IS NULL THEN 'unknown_card' END,
    CASE WHEN t.amount IS NULL THEN 'amount_missing' END,
    CASE WHEN t.amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN length(t.txn_type) > 50 THEN 'txn_type_too_long' END,
    CASE WHEN length(t.description) > 255 THEN 'description_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM t
)
SELECT txn_id, len(reasons) = 0 AS accepted, reasons FROM r
