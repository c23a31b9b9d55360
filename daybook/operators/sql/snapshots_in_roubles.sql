-- Every snapshot at every rate that is valid on its own date.
SELECT s.on_date, s.account_rk, r.first_day AS rate_date, s.currency_rk, s.balance_out,
       ifnull(r.reduced_cource, 1)::DECIMAL(14,8) AS rate,
       (s.balance_out * rate)::DECIMAL(23,8) AS balance_out_rub
FROM ft_balance_f s
LEFT JOIN {{closed_rates}} r ON r.currency_rk = s.currency_rk AND r.first_day <= s.on_date AND r.last_day >= s.on_date
