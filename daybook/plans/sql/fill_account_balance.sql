-- The first day's balances, on top of the seed.
WITH today AS (SELECT DATE '2018-01-01' AS on_date), yesterday AS {{seed_opening_balances}}
SELECT * FROM {{next_day_balances}}
