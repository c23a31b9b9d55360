-- Postings between two different accounts.
SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, debet_amount AS amount
FROM ft_posting_f
WHERE debet_account_rk <> credit_account_rk
