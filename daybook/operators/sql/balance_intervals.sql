-- Runs of consecutive days with the same balances.
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, balance_out, balance_out_rub
FROM (
    SELECT *, on_date - row_number() OVER (PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date)::INTEGER AS run
    FROM {{backfill_balances}}
)
GROUP BY account_rk, balance_out, balance_out_rub, run
