-- Rows breaking a row rule; a rule on a NULL value passes.
SELECT DISTINCT 'cards' AS table_name, 'billing_day_range' AS rule, CAST(card_id AS VARCHAR) AS row_key FROM cards WHERE NOT (billing_day BETWEEN 1 AND 31)
UNION SELECT DISTINCT 'card_txns', 'amount_positive', CAST(txn_id AS VARCHAR) FROM card_txns WHERE NOT (amount > 0)
UNION SELECT DISTINCT 'payments', 'amount_positive', CAST(payment_id AS VARCHAR) FROM payments WHERE NOT (amount > 0)
UNION SELECT DISTINCT 'bills', 'remaining_nonnegative', CAST(bill_id AS VARCHAR) FROM bills WHERE NOT (remaining_amount >= 0)
UNION SELECT DISTINCT 'bills', 'status_known', CAST(bill_id AS VARCHAR) FROM bills
  WHERE NOT (upper(rtrim(bill_status, ' ')) IN ('GENERATED', 'PAID', 'MIN_PAID', 'PARTIAL', 'OVERDUE'))
UNION SELECT DISTINCT 'bills', 'start_before_end', CAST(bill_id AS VARCHAR) FROM bills WHERE NOT (billing_start_date < billing_end_date)
UNION SELECT DISTINCT 'bills', 'total_covers_minimum', CAST(bill_id AS VARCHAR) FROM bills WHERE NOT (total_amount >= minimum_due)
