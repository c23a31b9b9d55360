-- What each mart holds on each day from the opening date on.
WITH stored AS (
    SELECT 'turnover' AS mart, on_date, account_rk,
           credit_amount + credit_amount_rub + debet_amount + debet_amount_rub IS NULL AS has_null
    FROM {{turnover_with_repeats}}
    UNION ALL
    SELECT 'balance', on_date, account_rk, balance_out + balance_out_rub IS NULL FROM {{backfill_balances}}
),
counted AS (SELECT *, count(*) OVER (PARTITION BY mart, on_date, account_rk) AS copies FROM stored),
grid AS (SELECT unnest(['turnover', 'balance']) AS mart, DATE '2017-12-31' + n::INTEGER AS on_date FROM range(32) days(n))
SELECT mart, on_date, count(account_rk) AS row_count, count(DISTINCT account_rk) AS account_count,
       count(DISTINCT account_rk) FILTER (copies > 1) AS repeated_accounts, count(*) FILTER (has_null) AS null_rows
FROM grid LEFT JOIN counted USING (mart, on_date)
GROUP BY mart, on_date
