-- Breadth first over every pair of account and arrival date, each visited once.
WITH RECURSIVE step AS MATERIALIZED (SELECT DISTINCT oper_date, payer, payee FROM {{transfers}} WHERE amount > 0),
arrival(account_rk, reached, steps) USING KEY (account_rk, reached) AS (
    SELECT DISTINCT payee, oper_date, 1 FROM step WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT payee, oper_date, latest.steps + 1
    FROM arrival latest
    JOIN step ON payer = latest.account_rk AND oper_date >= latest.reached
    ANTI JOIN recurring.arrival seen ON seen.account_rk = payee AND seen.reached = oper_date
)
SELECT account_rk, min(reached) AS first_reached, min(steps) AS fewest_steps
FROM arrival
WHERE account_rk IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
