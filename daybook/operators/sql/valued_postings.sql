-- Every posting with the ledger, currency, rate and rouble value of each side.
WITH terms AS MATERIALIZED {{booking_terms}}
SELECT p.*,
       c.ledger_account AS credit_ledger, c.currency_rk AS credit_currency, c.rate AS credit_rate,
       (p.credit_amount * c.rate)::DECIMAL(23,8) AS credit_rub,
       d.ledger_account AS debet_ledger, d.currency_rk AS debet_currency, d.rate AS debet_rate,
       (p.debet_amount * d.rate)::DECIMAL(23,8) AS debet_rub
FROM ft_posting_f p
JOIN terms c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk
JOIN terms d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
