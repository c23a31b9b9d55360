-- Turnover rows without a balance row.
WITH orphan AS (SELECT * FROM {{backfill_turnover}} ANTI JOIN {{backfill_balances}} USING (on_date, account_rk)),
v AS (SELECT * FROM md_account_d WHERE data_actual_date <= data_actual_end_date)
SELECT on_date, account_rk, credit_amount, debet_amount,
       CASE WHEN count(data_actual_date) = 0 THEN 'unknown'
            WHEN bool_and(data_actual_date > on_date) THEN 'not_yet_open'
            WHEN bool_and(data_actual_end_date < on_date) THEN 'closed'
            ELSE 'gap' END AS reason
FROM orphan LEFT JOIN v USING (account_rk)
GROUP BY on_date, account_rk, credit_amount, debet_amount
