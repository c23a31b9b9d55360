-- Daily totals of both marts, after a first attempt that stopped on 17 January.
WITH t AS (
    SELECT on_date, count(*) AS n, sum(debet_amount_rub) AS debet, sum(credit_amount_rub) AS credit
    FROM {{backfill_turnover}} GROUP BY on_date
),
b AS (SELECT on_date, count(*) AS n, sum(balance_out_rub) AS balance FROM {{backfill_balances}} GROUP BY on_date)
SELECT on_date, if(on_date < DATE '2018-01-17', 1, 2) AS attempt,
       ifnull(t.n, 0) AS turnover_rows, ifnull(b.n, 0) AS balance_rows,
       ifnull(debet, 0)::DECIMAL(23,8) AS debet_amount_rub, ifnull(credit, 0)::DECIMAL(23,8) AS credit_amount_rub,
       ifnull(balance, 0)::DECIMAL(23,8) AS balance_out_rub
FROM {{month_calendar}} LEFT JOIN t USING (on_date) LEFT JOIN b USING (on_date)
