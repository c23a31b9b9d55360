-- The chart of accounts after the delivery; line_id is null for a row that it left alone.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS line_id FROM md_ledger_account_s
    UNION ALL
    SELECT cells[1], cells[2], try_cast(cells[3] AS INTEGER), cells[4], cells[5], try_cast(cells[6] AS INTEGER), cells[7],
           try_cast(cells[8] AS INTEGER), cells[9], cells[10], try_cast(cells[11] AS DATE), try_cast(cells[12] AS DATE), line_id
    FROM {{judged_lines}} WHERE verdict = 'accepted' AND target_table = 'md_ledger_account_s'
)
QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY line_id DESC NULLS LAST) = 1
