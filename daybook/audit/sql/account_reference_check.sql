-- The rules that each account breaks on the month's last day.
SELECT * FROM (
    SELECT a.account_rk,
           unnest([if(regexp_full_match(a.account_number, '[0-9]{20}'), NULL, 'bad_number'),
                   if(a.direction IS NULL, 'unknown_type', NULL),
                   if(l.ledger_account IS NULL, 'unknown_ledger', NULL),
                   if(l.characteristic <> a.char_type, 'wrong_side', NULL),
                   if(c.currency_rk IS NULL, 'unknown_currency', NULL),
                   if(c.currency_code <> a.currency_code, 'code_mismatch', NULL)]) AS rule,
           a.account_number
    FROM {{accounts_in_force}} a
    LEFT JOIN {{chart_at_month_end}} l ON l.ledger_account = a.ledger_account
    LEFT JOIN {{currencies_in_force}} c ON c.on_date = a.on_date AND c.currency_rk = a.currency_rk
    WHERE a.on_date = DATE '2018-01-31'
)
WHERE rule IS NOT NULL
