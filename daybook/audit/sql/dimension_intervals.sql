-- The validity intervals of all four dimensions.
WITH stored(source_table, entity_id, start_date, end_date) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d
    UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
)
SELECT *, ifnull(end_date, DATE '9999-12-31') AS last_day FROM stored
