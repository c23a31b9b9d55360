-- Assets less liabilities per day and currency.
WITH summed AS (
    SELECT on_date, currency_rk, sum(if(direction = 1, balance_out, 0))::DECIMAL(23,8) AS assets,
           sum(if(direction = -1, balance_out, 0))::DECIMAL(23,8) AS liabilities,
           sum(direction * balance_out)::DECIMAL(23,8) AS net_position
    FROM {{typed_balances}} GROUP BY on_date, currency_rk
)
SELECT on_date, currency_rk, code_iso_char, assets, liabilities, net_position,
       ifnull(reduced_cource, 1)::DECIMAL(14,8) AS rate, (net_position * rate)::DECIMAL(23,8) AS net_position_rub
FROM summed
LEFT JOIN {{currencies_in_force}} USING (on_date, currency_rk)
LEFT JOIN {{rates_in_force}} USING (on_date, currency_rk)
