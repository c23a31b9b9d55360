-- Month-end balances, attributed to the newest inflows first.
WITH inflow AS (
    SELECT b.account_rk, b.balance_out, day(t.on_date) AS dom,
           greatest(if(direction = 1, debet_amount, credit_amount), 0) AS amount
    FROM {{typed_balances}} b LEFT JOIN {{backfill_turnover}} t USING (account_rk)
    WHERE b.on_date = DATE '2018-01-31' AND b.balance_out > 0
)
SELECT account_rk, balance_out,
       least(balance_out, sum(if(dom >= 25, amount, 0)))::DECIMAL(23,8) AS age_0_6,
       least(balance_out - age_0_6, sum(if(dom BETWEEN 18 AND 24, amount, 0)))::DECIMAL(23,8) AS age_7_13,
       least(balance_out - age_0_6 - age_7_13, sum(if(dom <= 17, amount, 0)))::DECIMAL(23,8) AS age_14_30,
       (balance_out - age_0_6 - age_7_13 - age_14_30)::DECIMAL(23,8) AS age_older
FROM inflow
GROUP BY account_rk, balance_out
