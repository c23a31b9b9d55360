-- Each turnover row against the account's rows up to its date.
WITH mart AS MATERIALIZED {{backfill_turnover}}
SELECT t.on_date, t.account_rk,
       ifnull(sum(e.credit_amount_rub) FILTER (t.on_date - e.on_date < 7), 0)::DECIMAL(23,8) AS credit_7d_rub,
       ifnull(sum(e.debet_amount_rub) FILTER (t.on_date - e.on_date < 7), 0)::DECIMAL(23,8) AS debet_7d_rub,
       ifnull(sum(e.credit_amount_rub), 0)::DECIMAL(23,8) AS credit_mtd_rub,
       ifnull(sum(e.debet_amount_rub), 0)::DECIMAL(23,8) AS debet_mtd_rub,
       (count(*) FILTER (t.on_date - e.on_date < 7))::INTEGER AS active_days_7d
FROM mart t JOIN mart e ON e.account_rk = t.account_rk AND e.on_date <= t.on_date
GROUP BY t.on_date, t.account_rk
