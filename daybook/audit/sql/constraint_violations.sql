-- Every broken constraint of every feed record.
WITH cell(source_table, record_id, column_name, content, required, max_length) AS (
    SELECT 'account_feed', change_id,
           unnest(['data_actual_date', 'data_actual_end_date', 'account_rk', 'currency_rk',
                   'account_number', 'char_type', 'currency_code']),
           unnest([data_actual_date::VARCHAR, data_actual_end_date::VARCHAR, account_rk::VARCHAR, currency_rk::VARCHAR,
                   account_number, char_type, currency_code]),
           true, unnest([NULL, NULL, NULL, NULL, 20, 1, 3])
    FROM account_feed
    UNION ALL
    SELECT 'rate_feed', change_id, unnest(['data_actual_date', 'currency_rk', 'code_iso_num']),
           unnest([data_actual_date::VARCHAR, currency_rk::VARCHAR, code_iso_num]),
           unnest([true, true, false]), unnest([NULL, NULL, 3])
    FROM rate_feed
    UNION ALL
    SELECT 'posting_feed', message_id, unnest(['oper_date', 'credit_account_rk', 'debet_account_rk']),
           unnest([oper_date::VARCHAR, credit_account_rk::VARCHAR, debet_account_rk::VARCHAR]), true, NULL
    FROM posting_feed
),
keyed AS (
    SELECT 'account_feed' AS source_table, change_id, data_actual_date, account_rk AS entity FROM account_feed
    UNION ALL
    SELECT 'rate_feed', change_id, data_actual_date, currency_rk FROM rate_feed
)
SELECT source_table, record_id, if(content IS NULL, 'not_null', 'too_long') AS rule, column_name
FROM cell WHERE (required AND content IS NULL) OR length(content) > max_length
UNION
SELECT source_table, change_id, 'duplicate_key', 'data_actual_date'
FROM keyed WHERE data_actual_date IS NOT NULL AND entity IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY source_table, data_actual_date, entity) > 1
