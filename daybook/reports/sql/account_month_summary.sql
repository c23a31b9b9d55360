-- Averages are taken in whole hundred-millionths, so that they are rounded exactly once.
WITH mart AS MATERIALIZED {{backfill_balances}},
standing AS (
    SELECT account_rk, any_value(balance_out) FILTER (on_date = DATE '2018-01-31') AS closing,
           count(balance_out) AS n, min(balance_out) AS min_balance, max(balance_out) AS max_balance,
           sum((balance_out * 100000000)::HUGEINT) AS own, sum((balance_out_rub * 100000000)::HUGEINT) AS rub
    FROM mart WHERE on_date >= DATE '2018-01-01' GROUP BY account_rk
),
moving AS (
    SELECT account_rk, sum(credit_amount) AS credit, sum(debet_amount) AS debet, count(*) AS days
    FROM {{backfill_turnover}} GROUP BY account_rk
)
SELECT account_rk, o.balance_out AS opening, closing, n::INTEGER AS balance_days, min_balance, max_balance,
       ((sign(own) * ((2 * abs(own) + n) // nullif(2 * n, 0)))::DECIMAL(24,0) * 0.00000001)::DECIMAL(23,8) AS avg_balance,
       ((sign(rub) * ((2 * abs(rub) + n) // nullif(2 * n, 0)))::DECIMAL(24,0) * 0.00000001)::DECIMAL(23,8) AS avg_balance_rub,
       ifnull(credit, 0)::DECIMAL(23,8) AS credit_amount, ifnull(debet, 0)::DECIMAL(23,8) AS debet_amount,
       ifnull(days, 0)::INTEGER AS active_days
FROM standing
LEFT JOIN moving USING (account_rk)
LEFT JOIN (SELECT * FROM mart WHERE on_date = DATE '2017-12-31') o USING (account_rk)
