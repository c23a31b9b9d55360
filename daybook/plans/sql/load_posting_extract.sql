-- The accepted posting lines, typed.
SELECT line_id, try_cast(cells[1] AS DATE) AS oper_date,
       try_cast(cells[2] AS BIGINT) AS credit_account_rk, try_cast(cells[3] AS BIGINT) AS debet_account_rk,
       try_cast(cells[4] AS DECIMAL(23,8)) AS credit_amount, try_cast(cells[5] AS DECIMAL(23,8)) AS debet_amount
FROM {{judged_lines}}
WHERE verdict = 'accepted' AND target_table = 'ft_posting_f'
