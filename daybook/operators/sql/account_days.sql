-- The account version in force on each day of the month.
SELECT on_date, account_rk, data_actual_date AS version_date, account_number, char_type, currency_rk
FROM {{accounts_in_force}}
