-- Cards with default grace days and status.
SELECT card_id, COALESCE(grace_days, 2) AS grace_days, COALESCE(card_status, 'ACTIVE') AS card_status FROM cards
