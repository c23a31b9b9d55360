-- The currency version in force on each day of the month.
SELECT c.on_date, v.currency_rk, v.currency_code, v.code_iso_char
FROM {{month_calendar}} c
JOIN md_currency_d v ON v.data_actual_date <= c.on_date AND ifnull(v.data_actual_end_date, c.on_date) >= c.on_date
QUALIFY row_number() OVER (PARTITION BY c.on_date, v.currency_rk ORDER BY v.data_actual_date DESC) = 1
