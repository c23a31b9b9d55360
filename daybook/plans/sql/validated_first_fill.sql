-- Every offered row with its key, its leftmost missing value and its leftmost oversize text, counted by outcome.
WITH offered(table_name, record_id, row_key, missing, oversize) AS (
    SELECT 'ft_posting_f', message_id, NULL,
           CASE WHEN oper_date IS NULL THEN 'oper_date' WHEN credit_account_rk IS NULL THEN 'credit_account_rk'
                WHEN debet_account_rk IS NULL THEN 'debet_account_rk' END,
           NULL
    FROM (FROM ft_posting_f UNION ALL BY NAME SELECT DISTINCT * FROM posting_feed)
    UNION ALL
    SELECT 'ft_balance_f', NULL, concat(on_date, ' ', account_rk),
           CASE WHEN on_date IS NULL THEN 'on_date' WHEN account_rk IS NULL THEN 'account_rk' END, NULL
    FROM ft_balance_f
    UNION ALL
    SELECT 'md_account_d', change_id, concat(data_actual_date, ' ', account_rk),
           CASE WHEN data_actual_date IS NULL THEN 'data_actual_date'
                WHEN data_actual_end_date IS NULL THEN 'data_actual_end_date' WHEN account_rk IS NULL THEN 'account_rk'
                WHEN account_number IS NULL THEN 'account_number' WHEN char_type IS NULL THEN 'char_type'
                WHEN currency_rk IS NULL THEN 'currency_rk' WHEN currency_code IS NULL THEN 'currency_code' END,
           CASE WHEN length(account_number) > 20 THEN 'account_number' WHEN length(char_type) > 1 THEN 'char_type'
                WHEN length(currency_code) > 3 THEN 'currency_code' END
    FROM (FROM md_account_d UNION ALL BY NAME FROM account_feed)
    UNION ALL
    SELECT 'md_exchange_rate_d', change_id, concat(data_actual_date, ' ', currency_rk),
           CASE WHEN data_actual_date IS NULL THEN 'data_actual_date' WHEN currency_rk IS NULL THEN 'currency_rk' END,
           CASE WHEN length(code_iso_num) > 3 THEN 'code_iso_num' END
    FROM (FROM md_exchange_rate_d UNION ALL BY NAME FROM rate_feed)
    UNION ALL
    SELECT 'md_currency_d', NULL, concat(data_actual_date, ' ', currency_rk),
           CASE WHEN currency_rk IS NULL THEN 'currency_rk' WHEN data_actual_date IS NULL THEN 'data_actual_date' END,
           CASE WHEN length(currency_code) > 3 THEN 'currency_code' WHEN length(code_iso_char) > 3 THEN 'code_iso_char' END
    FROM md_currency_d
    UNION ALL
    SELECT 'md_ledger_account_s', NULL, concat(start_date, ' ', ledger_account),
           CASE WHEN ledger_account IS NULL THEN 'ledger_account' WHEN start_date IS NULL THEN 'start_date' END,
           CASE WHEN length(chapter) > 1 THEN 'chapter' WHEN length(chapter_name) > 16 THEN 'chapter_name'
                WHEN length(section_name) > 22 THEN 'section_name' WHEN length(subsection_name) > 21 THEN 'subsection_name'
                WHEN length(ledger1_account_name) > 47 THEN 'ledger1_account_name'
                WHEN length(ledger_account_name) > 153 THEN 'ledger_account_name'
                WHEN length(characteristic) > 1 THEN 'characteristic' END
    FROM md_ledger_account_s
    UNION ALL
    SELECT 'etl_log', NULL, log_id::VARCHAR,
           CASE WHEN log_id IS NULL THEN 'log_id' WHEN process IS NULL THEN 'process' WHEN event IS NULL THEN 'event'
                WHEN created_at IS NULL THEN 'created_at' END,
           NULL
    FROM etl_log
),
judged AS (
    SELECT *, CASE WHEN missing IS NOT NULL THEN 'not_null'
                   WHEN oversize IS NOT NULL THEN 'too_long'
                   WHEN row_key IS NOT NULL AND 1 < row_number() OVER (
                       PARTITION BY table_name, row_key, missing, oversize ORDER BY record_id NULLS FIRST)
                   THEN 'duplicate_key'
                   ELSE 'stored' END AS outcome
    FROM offered
)
SELECT table_name, outcome, coalesce(missing, oversize) AS column_name,
       if(outcome = 'stored', NULL, record_id) AS record_id, count(*) AS row_count
FROM judged
GROUP BY ALL
