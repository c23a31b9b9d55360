-- Both sides of every booking day in roubles.
SELECT oper_date, count(*) AS postings,
       count(*) FILTER (credit_amount IS NULL OR debet_amount IS NULL) AS incomplete,
       count(*) FILTER (credit_account_rk = debet_account_rk) AS self_postings,
       sum(ifnull(debet_rub, 0))::DECIMAL(23,8) AS debet_rub, sum(ifnull(credit_rub, 0))::DECIMAL(23,8) AS credit_rub,
       sum(ifnull(debet_rub, 0) - ifnull(credit_rub, 0))::DECIMAL(23,8) AS difference_rub
FROM {{valued_postings}}
GROUP BY oper_date
