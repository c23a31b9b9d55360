-- Both legs of every posting, in the accounts' own currencies.
SELECT oper_date,
       unnest(['credit', 'debit']) AS side,
       unnest([credit_account_rk, debet_account_rk]) AS account_rk,
       unnest([debet_account_rk, credit_account_rk]) AS counter_account_rk,
       unnest([credit_amount, debet_amount]) AS amount
FROM ft_posting_f
