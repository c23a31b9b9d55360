-- The month's balance mart, one day after the other.
WITH RECURSIVE move AS MATERIALIZED (
    SELECT on_date, account_rk,
           direction * (ifnull(debet_amount, 0) - ifnull(credit_amount, 0)) AS own,
           direction * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)) AS rub
    FROM {{accounts_in_force}} LEFT JOIN {{backfill_turnover}} USING (on_date, account_rk)
    UNION ALL
    -- A row without an account carries the recursion from each day to the next.
    SELECT on_date, NULL, NULL, NULL FROM {{month_calendar}}
),
opening AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub
    FROM {{snapshots_in_roubles}}
    WHERE on_date = DATE '2017-12-31'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY rate_date DESC) = 1
    UNION ALL
    SELECT DATE '2017-12-31', NULL, NULL, NULL
),
closed AS (
    SELECT * FROM opening
    UNION ALL
    SELECT move.on_date, move.account_rk,
           (ifnull(y.balance_out, 0) + move.own)::DECIMAL(23,8),
           (ifnull(y.balance_out_rub, 0) + move.rub)::DECIMAL(23,8)
    FROM closed clock
    JOIN move ON move.on_date = clock.on_date + 1
    LEFT JOIN closed y ON y.account_rk = move.account_rk
    WHERE clock.account_rk IS NULL
)
SELECT * FROM closed WHERE account_rk IS NOT NULL
