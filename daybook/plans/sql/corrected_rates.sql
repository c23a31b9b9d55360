-- The exchange rates after their feed.
SELECT * EXCLUDE (entered_at, change_id) FROM (
    SELECT * FROM md_exchange_rate_d
    UNION ALL BY NAME
    SELECT * FROM rate_feed
    WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL AND ifnull(length(code_iso_num), 0) <= 3
)
QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY entered_at DESC NULLS LAST, change_id DESC) = 1
