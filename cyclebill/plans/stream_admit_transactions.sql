-- Accepted transactions, once per txn_id, all columns unchanged.
SELECT DISTINCT * FROM card_txns
WHERE card_id IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
  AND amount > 0 AND (txn_type IS NULL OR length(txn_type) <= 50)
  AND (description IS NULL OR length(description) <= 255)
