-- For each day of the month, every combination of a valid account version and a valid rate.
WITH quote AS (
    SELECT c.on_date, r.*
    FROM {{month_calendar}} c JOIN {{closed_rates}} r ON r.first_day <= c.on_date AND r.last_day >= c.on_date
),
version AS (
    SELECT c.on_date, a.*
    FROM {{month_calendar}} c
    JOIN md_account_d a ON a.data_actual_date <= c.on_date AND a.data_actual_end_date >= c.on_date
)
SELECT on_date, account_rk, data_actual_date AS version_date, first_day AS rate_date, account_number, char_type,
       currency_rk, ifnull(reduced_cource, 1)::DECIMAL(14,8) AS rate
FROM version LEFT JOIN quote USING (on_date, currency_rk)
