-- Balances that no longer follow from the day before, after one day was rerun with its late postings.
WITH stored AS MATERIALIZED {{rerun_closed_day}},
turnover AS (
    SELECT * FROM {{backfill_turnover}} WHERE on_date <> DATE '2018-01-15'
    UNION ALL
    SELECT * FROM {{turnover_with_feed}} WHERE on_date = DATE '2018-01-15'
)
SELECT b.*,
       (ifnull(y.balance_out, 0) + direction * (ifnull(debet_amount, 0) - ifnull(credit_amount, 0)))::DECIMAL(23,8) AS expected,
       (ifnull(y.balance_out_rub, 0)
        + direction * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)))::DECIMAL(23,8) AS expected_rub
FROM stored b
JOIN {{accounts_in_force}} USING (on_date, account_rk)
LEFT JOIN turnover USING (on_date, account_rk)
LEFT JOIN stored y ON y.account_rk = b.account_rk AND y.on_date = b.on_date - 1
WHERE b.balance_out <> expected OR b.balance_out_rub <> expected_rub
