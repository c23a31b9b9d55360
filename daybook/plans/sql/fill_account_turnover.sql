-- One day of turnover, as the one-day job stores it.
SELECT * FROM {{turnover_with_repeats}} WHERE on_date = DATE '2018-01-15'
