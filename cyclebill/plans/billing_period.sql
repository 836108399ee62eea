-- Billing periods of the cards due on 2025-03-31.
SELECT card_id, CAST(DATE '2025-03-31' - INTERVAL 1 MONTH AS DATE) AS billing_start_date,
       DATE '2025-03-31' AS billing_end_date
FROM cards WHERE billing_day = 31
