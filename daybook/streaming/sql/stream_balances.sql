-- The stream ends where a fresh backfill with all messages would.
SELECT * FROM {{balances_with_feed}}
