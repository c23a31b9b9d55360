-- The currency list after the delivery; line_id is null for a row that it left alone.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS line_id FROM md_currency_d
    UNION ALL
    SELECT try_cast(cells[1] AS BIGINT), try_cast(cells[2] AS DATE), try_cast(cells[3] AS DATE), cells[4], cells[5], line_id
    FROM {{judged_lines}} WHERE verdict = 'accepted' AND target_table = 'md_currency_d'
)
QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY line_id DESC NULLS LAST) = 1
