-- The snapshots after the delivery; line_id is null for a row that it left alone.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS line_id FROM ft_balance_f
    UNION ALL
    SELECT try_cast(cells[1] AS DATE), try_cast(cells[2] AS BIGINT), try_cast(cells[3] AS BIGINT),
           try_cast(cells[4] AS DECIMAL(23,8)), line_id
    FROM {{judged_lines}} WHERE verdict = 'accepted' AND target_table = 'ft_balance_f'
)
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY line_id DESC NULLS LAST) = 1
