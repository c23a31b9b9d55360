-- The month's postings by debited and credited ledger.
SELECT debet_ledger, credit_ledger, count(*) AS postings,
       sum(ifnull(debet_rub, 0))::DECIMAL(23,8) AS debet_rub, sum(ifnull(credit_rub, 0))::DECIMAL(23,8) AS credit_rub
FROM {{valued_postings}}
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
GROUP BY debet_ledger, credit_ledger
