-- The declared tables and their sizes after the first fill.
SELECT 'ds' AS layer, 'ft_balance_f' AS table_name, 4 AS column_count, count(*) AS row_count FROM ft_balance_f
UNION ALL SELECT 'ds', 'ft_posting_f', 5, count(*) FROM ft_posting_f
UNION ALL SELECT 'ds', 'md_account_d', 7, count(*) FROM md_account_d
UNION ALL SELECT 'ds', 'md_currency_d', 5, count(*) FROM md_currency_d
UNION ALL SELECT 'ds', 'md_exchange_rate_d', 5, count(*) FROM md_exchange_rate_d
UNION ALL SELECT 'ds', 'md_ledger_account_s', 12, count(*) FROM md_ledger_account_s
UNION ALL SELECT 'logs', 'etl_log', 9, count(*) FROM etl_log
UNION ALL SELECT 'dm', 'dm_account_turnover_f', 6, 0
UNION ALL SELECT 'dm', 'dm_account_balance_f', 4, 0
UNION ALL SELECT 'dm', 'dm_f101_round_f', 17, 0
UNION ALL SELECT 'dm', 'dm_f101_round_f_v2', 17, 0
