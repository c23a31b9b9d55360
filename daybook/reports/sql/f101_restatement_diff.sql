-- The trial balance with and without the late postings, figure by figure.
WITH everything AS MATERIALIZED {{postings_with_feed}},
first_edition AS MATERIALIZED {{f101_report}},
second_edition AS MATERIALIZED (WITH ft_posting_f AS (FROM everything) FROM {{f101_report}}),
o AS (UNPIVOT first_edition ON COLUMNS('^(balance|turn)_') INTO NAME measure VALUE old_value),
n AS (UNPIVOT second_edition ON COLUMNS('^(balance|turn)_') INTO NAME measure VALUE new_value)
SELECT ledger_account, characteristic, measure, o.chapter, old_value, new_value,
       (new_value - old_value)::DECIMAL(23,8) AS difference
FROM o JOIN n USING (ledger_account, characteristic, measure)
WHERE old_value <> new_value
