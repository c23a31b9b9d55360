-- Postings that occur more than once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies,
       (sum(credit_amount) - credit_amount)::DECIMAL(23,8) AS excess_credit,
       (sum(debet_amount) - debet_amount)::DECIMAL(23,8) AS excess_debet
FROM ft_posting_f
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING count(*) > 1
