-- Postings whose legs differ in value.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CASE WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'missing_amount'
            WHEN credit_currency = debet_currency AND credit_amount <> debet_amount THEN 'unequal'
            WHEN credit_currency <> debet_currency
                 AND 100 * abs(debet_rub - credit_rub) > greatest(abs(debet_rub), abs(credit_rub)) THEN 'rate_gap'
       END AS reason,
       (debet_rub - credit_rub)::DECIMAL(23,8) AS difference_rub
FROM {{valued_postings}}
WHERE reason IS NOT NULL
