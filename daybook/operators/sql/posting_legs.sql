-- Both legs of every posting, valued as of the booking day.
WITH valued AS MATERIALIZED {{valued_postings}}
SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, debet_account_rk AS counter_account_rk,
       credit_ledger AS ledger_account, credit_currency AS currency_rk, credit_amount AS amount,
       credit_rate AS rate, credit_rub AS amount_rub
FROM valued
UNION ALL
SELECT oper_date, 'debit', debet_account_rk, credit_account_rk, debet_ledger, debet_currency, debet_amount,
       debet_rate, debet_rub
FROM valued
