-- A fresh backfill with the corrected accounts, against the one without.
WITH corrected AS MATERIALIZED {{corrected_accounts}},
restated AS MATERIALIZED (WITH md_account_d AS (FROM corrected) FROM {{backfill_balances}})
SELECT * FROM {{balance_changes}}
