-- One unbroken run from the snapshot of 24 December, with New Year's Eve compared with the source.
WITH RECURSIVE calendar AS (
    SELECT day::DATE AS on_date FROM generate_series(DATE '2017-12-25', DATE '2018-01-31', INTERVAL 1 DAY) t(day)
),
in_force AS (
    SELECT on_date, account_rk, CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS direction
    FROM calendar JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1
),
move AS MATERIALIZED (
    SELECT on_date, account_rk,
           direction * (ifnull(debet_amount, 0) - ifnull(credit_amount, 0)) AS own,
           direction * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)) AS rub
    FROM in_force LEFT JOIN {{turnover_of_all_dates}} USING (on_date, account_rk)
    UNION ALL
    -- A row without an account carries the recursion from each day to the next.
    SELECT on_date, NULL, NULL, NULL FROM calendar
),
seed AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub
    FROM {{snapshots_in_roubles}}
    WHERE on_date = DATE '2017-12-24'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY rate_date DESC) = 1
    UNION ALL
    SELECT DATE '2017-12-24', NULL, NULL, NULL
),
closed AS (
    SELECT * FROM seed
    UNION ALL
    SELECT move.on_date, move.account_rk,
           (ifnull(y.balance_out, 0) + move.own)::DECIMAL(23,8),
           (ifnull(y.balance_out_rub, 0) + move.rub)::DECIMAL(23,8)
    FROM closed clock
    JOIN move ON move.on_date = clock.on_date + 1
    LEFT JOIN closed y ON y.account_rk = move.account_rk
    WHERE clock.account_rk IS NULL
)
SELECT account_rk, o.balance_out AS opening, o.balance_out_rub AS opening_rub, s.balance_out AS source_balance,
       (s.balance_out - o.balance_out)::DECIMAL(23,8) AS difference,
       CASE WHEN o.on_date IS NULL THEN if(s.on_date IS NULL, 'new', 'source_only')
            WHEN s.on_date IS NULL THEN 'mart_only'
            WHEN difference IS NULL THEN 'unchecked'
            ELSE if(difference = 0, 'match', 'break') END AS status,
       c.balance_out AS closing, c.balance_out_rub AS closing_rub
FROM (FROM closed WHERE on_date = DATE '2017-12-31') o
FULL JOIN (FROM closed WHERE on_date = DATE '2018-01-31') c USING (account_rk)
FULL JOIN (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') s USING (account_rk)
WHERE account_rk IS NOT NULL
