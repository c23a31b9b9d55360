-- Per detail table, where the delivered lines went.
WITH sizes(target_table, rows_before, rows_after, delivered) AS (
    SELECT 'ft_posting_f', (SELECT count(*) FROM ft_posting_f), (SELECT count(*) FROM ft_posting_f) + count(*), count(*)
    FROM {{load_posting_extract}}
    UNION ALL SELECT 'ft_balance_f', (SELECT count(*) FROM ft_balance_f), count(*), count(line_id) FROM {{loaded_snapshots}}
    UNION ALL SELECT 'md_account_d', (SELECT count(*) FROM md_account_d), count(*), count(line_id) FROM {{loaded_accounts}}
    UNION ALL SELECT 'md_currency_d', (SELECT count(*) FROM md_currency_d), count(*), count(line_id) FROM {{loaded_currencies}}
    UNION ALL SELECT 'md_exchange_rate_d', (SELECT count(*) FROM md_exchange_rate_d), count(*), count(line_id) FROM {{loaded_rates}}
    UNION ALL SELECT 'md_ledger_account_s', (SELECT count(*) FROM md_ledger_account_s), count(*), count(line_id) FROM {{loaded_chart}}
)
SELECT target_table, count(line_id) AS lines_read,
       count(*) FILTER (verdict = 'header') AS header_lines,
       count(*) FILTER (verdict NOT IN ('header', 'accepted')) AS rejected_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       rows_after - rows_before AS rows_inserted, delivered - (rows_after - rows_before) AS rows_replaced, rows_after
FROM sizes LEFT JOIN {{judged_lines}} USING (target_table)
GROUP BY target_table, rows_before, rows_after, delivered
