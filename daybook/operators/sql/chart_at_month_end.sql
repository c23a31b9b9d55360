-- The chart rows in force on the month's last day, with the ledger account as text.
SELECT ledger_account::VARCHAR AS ledger_account, chapter, section_number, ledger1_account, characteristic
FROM md_ledger_account_s
WHERE start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-31')
QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
