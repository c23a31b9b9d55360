-- Every typed account-day with its turnover and the day before, summed by ledger.
WITH mart AS MATERIALIZED {{backfill_balances}}
SELECT b.on_date, ledger_account, char_type AS characteristic, count(*) AS accounts,
       sum(ifnull(y.balance_out_rub, 0))::DECIMAL(23,8) AS balance_in_rub,
       sum(ifnull(debet_amount_rub, 0))::DECIMAL(23,8) AS debet_amount_rub,
       sum(ifnull(credit_amount_rub, 0))::DECIMAL(23,8) AS credit_amount_rub,
       sum(b.balance_out_rub)::DECIMAL(23,8) AS balance_out_rub
FROM mart b
JOIN {{accounts_in_force}} USING (on_date, account_rk)
LEFT JOIN {{backfill_turnover}} USING (on_date, account_rk)
LEFT JOIN mart y ON y.account_rk = b.account_rk AND y.on_date = b.on_date - 1
WHERE direction IS NOT NULL
GROUP BY b.on_date, ledger_account, char_type
