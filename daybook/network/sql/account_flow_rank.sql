-- Twenty steps, with the scores of accounts that pay nobody shared out explicitly.
WITH RECURSIVE transfer AS MATERIALIZED {{transfers}},
account AS MATERIALIZED (
    SELECT account_rk, sum(pays) AS paid, count(*) OVER () AS n
    FROM (SELECT payer AS account_rk, 1 AS pays FROM transfer UNION ALL SELECT payee, 0 FROM transfer)
    GROUP BY account_rk
),
ranked(step, account_rk, paid, n, score) AS (
    SELECT 0, account_rk, paid, n, 1 / n::DOUBLE FROM account
    UNION ALL
    SELECT step + 1, account_rk, paid, n,
           0.15::DOUBLE / n + 0.85::DOUBLE * (ifnull(received, 0) + sum(if(paid = 0, score, 0)) OVER () / n)
    FROM ranked
    LEFT JOIN (SELECT payee, sum(score / paid) AS received FROM ranked JOIN transfer ON payer = account_rk GROUP BY payee)
           ON payee = account_rk
    WHERE step < 20
)
SELECT account_rk, score FROM ranked WHERE step = 20
