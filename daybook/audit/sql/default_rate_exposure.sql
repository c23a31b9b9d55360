-- Foreign turnover without a rate, valued at the last rate that was quoted.
WITH exposed AS (
    SELECT on_date, currency_rk, count(*) AS accounts,
           sum(ifnull(credit_amount, 0) + ifnull(debet_amount, 0))::DECIMAL(23,8) AS gross_amount
    FROM {{backfill_turnover}}
    JOIN {{accounts_in_force}} USING (on_date, account_rk)
    LEFT JOIN {{rates_in_force}} USING (on_date, currency_rk)
    WHERE currency_code <> '810' AND reduced_cource IS NULL
    GROUP BY on_date, currency_rk
)
SELECT e.*, r.reduced_cource AS last_rate,
       ((gross_amount * last_rate)::DECIMAL(23,8) - gross_amount)::DECIMAL(23,8) AS misstated_rub
FROM exposed e
ASOF LEFT JOIN (SELECT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
     ON r.currency_rk = e.currency_rk AND e.on_date >= r.data_actual_date
