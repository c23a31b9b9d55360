-- Own-currency totals per day and account, on all dates. A leg is zero on its opposite side.
SELECT oper_date AS on_date, account_rk,
       sum(if(side = 'credit', amount, 0))::DECIMAL(23,8) AS credit_amount,
       sum(if(side = 'debit', amount, 0))::DECIMAL(23,8) AS debet_amount
FROM {{plain_legs}}
GROUP BY oper_date, account_rk
