-- All columns of the version in force on each day of the month, and the sign that debits have in its balance.
SELECT c.on_date, a.*, left(a.account_number, 5) AS ledger_account,
       CASE unicode(a.char_type) WHEN 1040 THEN 1 WHEN 1055 THEN -1 END AS direction
FROM {{month_calendar}} c
JOIN md_account_d a ON a.data_actual_date <= c.on_date AND a.data_actual_end_date >= c.on_date
QUALIFY row_number() OVER (PARTITION BY c.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1
