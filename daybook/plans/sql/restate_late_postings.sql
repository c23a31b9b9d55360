-- A fresh backfill with the late postings, against the one without.
WITH restated AS MATERIALIZED {{balances_with_feed}}
SELECT * EXCLUDE (change_type) FROM {{balance_changes}}
