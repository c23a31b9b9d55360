-- Balances that the next day does not carry on.
WITH mart AS MATERIALIZED {{backfill_balances}}
SELECT b.*, if(n.account_rk IS NULL, 'no_version', 'unknown_type') AS reason,
       (SELECT min(l.on_date) FROM mart l
        WHERE l.account_rk = b.account_rk AND l.on_date > b.on_date AND l.balance_out IS NOT NULL) AS resumes_on
FROM mart b LEFT JOIN mart n ON n.account_rk = b.account_rk AND n.on_date = b.on_date + 1
WHERE b.on_date < DATE '2018-01-31' AND (b.balance_out <> 0 OR b.balance_out_rub <> 0) AND n.balance_out IS NULL
