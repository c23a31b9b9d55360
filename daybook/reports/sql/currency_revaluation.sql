-- Foreign month-end balances at the month-end rate.
SELECT account_rk, currency_rk, char_type, balance_out, balance_out_rub,
       ifnull(reduced_cource, 1)::DECIMAL(14,8) AS rate, reduced_cource IS NULL AS rate_missing,
       (balance_out * rate)::DECIMAL(23,8) AS revalued_rub,
       (direction * (revalued_rub - balance_out_rub))::DECIMAL(23,8) AS gain_rub
FROM {{typed_balances}} LEFT JOIN {{rates_in_force}} USING (on_date, currency_rk)
WHERE on_date = DATE '2018-01-31' AND currency_code <> '810'
