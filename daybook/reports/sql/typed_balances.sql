-- The month's balances that are not null, each with its account's version in force.
SELECT * FROM {{backfill_balances}} JOIN {{accounts_in_force}} USING (on_date, account_rk) WHERE balance_out IS NOT NULL
