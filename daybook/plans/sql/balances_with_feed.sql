-- The month's balance mart with the late postings counted.
WITH everything AS MATERIALIZED {{postings_with_feed}}
SELECT * FROM (WITH ft_posting_f AS (FROM everything) FROM {{backfill_balances}})
