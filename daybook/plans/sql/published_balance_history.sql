-- The month's balances computed anew for every night, then cut into runs of nights with equal figures.
WITH nights AS (
    SELECT day::DATE AS night FROM generate_series(DATE '2018-01-01', DATE '2018-02-09', INTERVAL 1 DAY) t(day)
),
known AS (
    SELECT *, DATE '2018-01-01' AS entered FROM ft_posting_f
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, entered_at), entered_at::DATE AS entered FROM {{complete_messages}}
),
sums AS (
    SELECT night, oper_date AS on_date, account_rk, sum(debit)::DECIMAL(23,8) AS debit, sum(credit)::DECIMAL(23,8) AS credit
    FROM (SELECT entered, oper_date, debet_account_rk AS account_rk, debet_amount AS debit, NULL AS credit FROM known
          UNION ALL
          SELECT entered, oper_date, credit_account_rk, NULL, credit_amount FROM known)
    JOIN nights ON entered <= night
    GROUP BY ALL
),
opening AS (
    SELECT account_rk, on_date AS chain, balance_out AS own, balance_out_rub AS rub
    FROM {{backfill_balances}} WHERE on_date = DATE '2017-12-31'
),
days AS (
    SELECT on_date, account_rk, direction, ifnull(reduced_cource, 1)::DECIMAL(14,8) AS rate,
           on_date - row_number() OVER (PARTITION BY account_rk, direction IS NULL ORDER BY on_date)::INTEGER AS chain
    FROM {{accounts_in_force}} LEFT JOIN {{rates_in_force}} USING (on_date, currency_rk)
),
published AS (
    SELECT night, on_date, account_rk,
           ifnull(debit, 0) - ifnull(credit, 0) AS net,
           ifnull((debit * rate)::DECIMAL(23,8), 0) - ifnull((credit * rate)::DECIMAL(23,8), 0) AS net_rub,
           (ifnull(own, 0) + sum(direction * net) OVER so_far)::DECIMAL(23,8) AS balance_out,
           (ifnull(rub, 0) + sum(direction * net_rub) OVER so_far)::DECIMAL(23,8) AS balance_out_rub
    FROM (FROM days JOIN nights ON on_date <= night)
    LEFT JOIN sums USING (night, on_date, account_rk)
    LEFT JOIN opening USING (account_rk, chain)
    WINDOW so_far AS (PARTITION BY night, account_rk, direction IS NULL, chain ORDER BY on_date)
),
runs AS (
    SELECT *, night - row_number() OVER (
               PARTITION BY on_date, account_rk, balance_out, balance_out_rub ORDER BY night)::INTEGER AS run
    FROM published
)
SELECT on_date, account_rk, min(night) AS known_from, nullif(max(night), DATE '2018-02-09') AS known_to,
       balance_out, balance_out_rub
FROM runs
GROUP BY on_date, account_rk, balance_out, balance_out_rub, run
