-- Both marts' rows of one day, on top of the backfilled day before.
WITH today AS (SELECT DATE '2018-01-15' AS on_date), yesterday AS {{backfill_balances}}
SELECT 'turnover' AS mart, * FROM {{fill_account_turnover}}
UNION ALL BY NAME
SELECT 'balance' AS mart, * FROM {{next_day_balances}}
