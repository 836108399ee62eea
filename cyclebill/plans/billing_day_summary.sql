-- Due cards per run date of 2025.
WITH run AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(r)
)
SELECT r.run_date, COUNT(c.card_id) AS due_cards, COUNT(c.card_id) = 0 AS no_cards_due
FROM run r LEFT JOIN cards c ON c.billing_day = day(r.run_date)
GROUP BY r.run_date
