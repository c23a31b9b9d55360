-- A fresh backfill with the corrected rates, against the one without.
WITH corrected AS MATERIALIZED {{corrected_rates}},
restated AS MATERIALIZED (WITH md_exchange_rate_d AS (FROM corrected) FROM {{backfill_balances}})
SELECT on_date, account_rk, new_balance_out AS balance_out, old_balance_out_rub, new_balance_out_rub,
       (new_balance_out_rub - old_balance_out_rub)::DECIMAL(23,8) AS difference_rub
FROM {{balance_changes}}
