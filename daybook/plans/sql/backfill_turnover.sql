-- The month's turnover mart.
SELECT * FROM {{turnover_of_all_dates}} WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
