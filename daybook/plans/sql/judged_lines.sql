-- Every extract line with its verdict and, in "cells", its fields with dates in ISO form.
-- A layout lists name:type:size per column, with ! after the name of a required one.
WITH layout(target_table, spec) AS (VALUES
    ('ft_posting_f', 'oper_date!:date credit_account_rk!:digits:18 debet_account_rk!:digits:18 '
        || 'credit_amount:decimal:15 debet_amount:decimal:15'),
    ('ft_balance_f', 'on_date!:date account_rk!:digits:18 currency_rk:digits:18 balance_out:decimal:15'),
    ('md_account_d', 'data_actual_date!:date data_actual_end_date!:date account_rk!:digits:18 '
        || 'account_number!:text:20 char_type!:text:1 currency_rk!:digits:18 currency_code!:text:3'),
    ('md_exchange_rate_d', 'data_actual_date!:date data_actual_end_date:date currency_rk!:digits:18 '
        || 'reduced_cource:decimal:6 code_iso_num:text:3'),
    ('md_currency_d', 'currency_rk!:digits:18 data_actual_date!:date data_actual_end_date:date '
        || 'currency_code:text:3 code_iso_char:text:3'),
    ('md_ledger_account_s', 'chapter:text:1 chapter_name:text:16 section_number:digits:9 section_name:text:22 '
        || 'subsection_name:text:21 ledger1_account:digits:9 ledger1_account_name:text:47 ledger_account!:digits:9 '
        || 'ledger_account_name:text:153 characteristic:text:1 start_date!:date end_date:date')
),
slot AS (
    SELECT target_table, place, rtrim(split_part(item, ':', 1), '!') AS name, contains(item, '!') AS required,
           split_part(item, ':', 2) AS kind, try_cast(split_part(item, ':', 3) AS INTEGER) AS size
    FROM (SELECT target_table, unnest(string_split(spec, ' ')) AS item,
                 generate_subscripts(string_split(spec, ' '), 1) AS place
          FROM layout)
),
cell AS (
    SELECT line_id, slot.*, nullif(trim(string_split(line_text, ';')[place], ' '), '') AS raw,
           if(kind = 'date', regexp_replace(raw, '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$', '\3-\2-\1'), raw) AS content,
           CASE kind
               WHEN 'text' THEN length(content) <= size
               WHEN 'digits' THEN regexp_full_match(content, '[0-9]+') AND length(content) <= size
               WHEN 'decimal' THEN regexp_full_match(content, '-?[0-9]+(\.[0-9]{1,8})?')
                                   AND length(split_part(ltrim(content, '-'), '.', 1)) <= size
               ELSE regexp_full_match(content, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND ifnull(year(try_cast(content AS DATE)) >= 1900, false)
           END AS fits
    FROM extract_lines JOIN slot USING (target_table)
),
checked AS (
    SELECT line_id, count(*) AS width, list(content ORDER BY place) AS cells,
           bool_and(ifnull(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = name, false)) AS named,
           arg_min(name, place) FILTER (required AND raw IS NULL) AS missing,
           arg_min(name, place) FILTER (raw IS NOT NULL AND NOT fits) AS invalid
    FROM cell GROUP BY line_id
)
SELECT line_id, file_name, target_table, cells,
       CASE WHEN width IS NULL THEN 'unknown_table'
            WHEN ifnull(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN len(string_split(line_text, ';')) <> width THEN 'field_count'
            WHEN named THEN 'header'
            WHEN missing IS NOT NULL THEN 'missing'
            WHEN invalid IS NOT NULL THEN 'invalid'
            ELSE 'accepted' END AS verdict,
       CASE verdict WHEN 'missing' THEN missing WHEN 'invalid' THEN invalid END AS column_name
FROM extract_lines LEFT JOIN checked USING (line_id)
