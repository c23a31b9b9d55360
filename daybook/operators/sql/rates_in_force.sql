-- The rate row in force on each day of the month.
SELECT c.on_date, r.currency_rk, r.reduced_cource
FROM {{month_calendar}} c
JOIN {{closed_rates}} r ON r.first_day <= c.on_date AND r.last_day >= c.on_date
QUALIFY row_number() OVER (PARTITION BY c.on_date, r.currency_rk ORDER BY r.first_day DESC) = 1
