-- Three steps that close, starting from the smallest account.
WITH step AS MATERIALIZED (SELECT *, count(*) AS n FROM {{transfers}} WHERE amount > 0 GROUP BY ALL)
SELECT a.oper_date, a.amount, a.payer AS first_rk, b.payer AS second_rk, c.payer AS third_rk, least(a.n, b.n, c.n) AS rounds
FROM step a
JOIN step b ON b.oper_date = a.oper_date AND b.amount = a.amount AND b.payer = a.payee
JOIN step c ON c.oper_date = a.oper_date AND c.amount = a.amount AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
