-- The distinct messages per hour of entry.
WITH message AS (
    SELECT DISTINCT *, oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL AS lacking FROM posting_feed
)
SELECT date_trunc('hour', entered_at) AS hour_start, count(*) AS messages, count(*) FILTER (lacking) AS incomplete,
       count(*) FILTER (NOT lacking AND oper_date < entered_at::DATE) AS late,
       min(oper_date) FILTER (NOT lacking AND oper_date < entered_at::DATE) AS earliest_oper_date
FROM message
GROUP BY hour_start
