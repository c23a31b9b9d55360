-- Turnover at the rate in force, on all dates.
SELECT t.on_date, t.account_rk,
       t.credit_amount, (t.credit_amount * terms.rate)::DECIMAL(23,8) AS credit_amount_rub,
       t.debet_amount, (t.debet_amount * terms.rate)::DECIMAL(23,8) AS debet_amount_rub
FROM {{account_totals}} t
JOIN {{booking_terms}} terms ON terms.oper_date = t.on_date AND terms.account_rk = t.account_rk
