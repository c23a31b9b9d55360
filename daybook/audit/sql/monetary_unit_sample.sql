-- One running total over all postings; the interval is a whole number, so whole roubles decide.
WITH laid_out AS (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, debet_rub AS value_rub,
           sum(debet_rub) OVER (ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount,
                                         credit_amount NULLS FIRST ROWS UNBOUNDED PRECEDING) AS running_rub
    FROM {{valued_postings}}
    WHERE debet_rub > 0
)
SELECT *, (floor(running_rub)::HUGEINT // 5000000 - floor(running_rub - value_rub)::HUGEINT // 5000000)::BIGINT AS hits
FROM laid_out
WHERE hits > 0
