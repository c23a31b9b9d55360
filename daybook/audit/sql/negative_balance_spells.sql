-- A spell starts on every negative day that does not follow another.
WITH negative AS (
    SELECT *, lag(on_date) OVER (PARTITION BY account_rk ORDER BY on_date) IS DISTINCT FROM on_date - 1 AS begins
    FROM {{backfill_balances}} WHERE on_date >= DATE '2018-01-01' AND balance_out < 0
)
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INTEGER AS day_count,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_on,
       max(on_date) = DATE '2018-01-31' AS ongoing
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY account_rk ORDER BY on_date) AS spell FROM negative)
GROUP BY account_rk, spell
