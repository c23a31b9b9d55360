-- The balances of the day in "today", from those in "yesterday": a row for every combination.
WITH version AS (
    SELECT today.on_date, a.account_rk, CASE unicode(a.char_type) WHEN 1040 THEN 1 WHEN 1055 THEN -1 END AS direction
    FROM today JOIN md_account_d a ON a.data_actual_date <= today.on_date AND a.data_actual_end_date >= today.on_date
),
net AS (
    SELECT on_date, account_rk, ifnull(debet_amount, 0) - ifnull(credit_amount, 0) AS own,
           ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0) AS rub
    FROM {{turnover_with_repeats}}
)
SELECT version.on_date, version.account_rk,
       (ifnull(y.balance_out, 0) + direction * ifnull(net.own, 0))::DECIMAL(23,8) AS balance_out,
       (ifnull(y.balance_out_rub, 0) + direction * ifnull(net.rub, 0))::DECIMAL(23,8) AS balance_out_rub
FROM version
LEFT JOIN net USING (on_date, account_rk)
LEFT JOIN yesterday y ON y.account_rk = version.account_rk AND y.on_date = version.on_date - 1
