-- The exchange rates, with open ends filled in.
SELECT currency_rk, reduced_cource, data_actual_date AS first_day,
       ifnull(data_actual_end_date, DATE '9999-12-31') AS last_day
FROM md_exchange_rate_d
