-- Each day against all of the account's earlier days.
WITH gross AS MATERIALIZED (
    SELECT on_date, account_rk, (abs(ifnull(credit_amount_rub, 0)) + abs(ifnull(debet_amount_rub, 0)))::DECIMAL(23,8) AS rub
    FROM {{backfill_turnover}}
)
SELECT g.on_date, g.account_rk, g.rub AS gross_rub, list(e.rub ORDER BY e.rub)[(count(*) + 1) // 2] AS median_rub,
       count(*)::INTEGER AS earlier_days
FROM gross g JOIN gross e ON e.account_rk = g.account_rk AND e.on_date < g.on_date
GROUP BY g.on_date, g.account_rk, g.rub
HAVING earlier_days >= 5 AND median_rub > 0 AND gross_rub > 10 * median_rub
