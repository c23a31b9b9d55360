-- The valid account versions of one day, each with every valid rate.
SELECT * EXCLUDE (on_date) FROM {{valid_account_rates}} WHERE on_date = DATE '2018-01-15'
