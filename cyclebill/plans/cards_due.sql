-- Cards due on 2025-06-15.
SELECT card_id, customer_id, billing_day, due_days, card_status FROM cards WHERE billing_day = 15
