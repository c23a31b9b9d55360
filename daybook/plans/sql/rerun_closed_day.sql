-- The balance mart with one day recomputed from the stored day before and all of its own postings.
WITH stored AS MATERIALIZED {{backfill_balances}}
SELECT * FROM stored WHERE on_date <> DATE '2018-01-15'
UNION ALL
SELECT a.on_date, a.account_rk,
       (ifnull(y.balance_out, 0) + direction * (ifnull(debet_amount, 0) - ifnull(credit_amount, 0)))::DECIMAL(23,8),
       (ifnull(y.balance_out_rub, 0) + direction * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)))::DECIMAL(23,8)
FROM {{accounts_in_force}} a
LEFT JOIN {{turnover_with_feed}} USING (on_date, account_rk)
LEFT JOIN stored y ON y.account_rk = a.account_rk AND y.on_date = a.on_date - 1
WHERE a.on_date = DATE '2018-01-15'
