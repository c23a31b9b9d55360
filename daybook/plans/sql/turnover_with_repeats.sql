-- The month's turnover, once per valid combination of account version and rate.
WITH rated AS (
    SELECT t.*, ifnull(r.rate, 1)::DECIMAL(14,8) AS rate
    FROM {{account_totals}} t
    JOIN {{month_calendar}} USING (on_date)
    LEFT JOIN {{valid_account_rates}} r USING (on_date, account_rk)
)
SELECT on_date, account_rk, credit_amount, (credit_amount * rate)::DECIMAL(23,8) AS credit_amount_rub,
       debet_amount, (debet_amount * rate)::DECIMAL(23,8) AS debet_amount_rub
FROM rated
