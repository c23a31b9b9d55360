-- Each complete posting message once.
SELECT DISTINCT * FROM posting_feed
WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
