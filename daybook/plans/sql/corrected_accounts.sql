-- The account versions after their feed; change_id is null for a row that it left alone.
SELECT * EXCLUDE (entered_at) FROM (
    SELECT * FROM md_account_d
    UNION ALL BY NAME
    SELECT * FROM account_feed
    WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
      AND account_rk IS NOT NULL AND currency_rk IS NOT NULL
      AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 3
)
QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY entered_at DESC NULLS LAST, change_id DESC) = 1
