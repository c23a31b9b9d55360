-- The opening snapshot, once per valid rate.
SELECT on_date, account_rk, balance_out, balance_out_rub
FROM {{snapshots_in_roubles}}
WHERE on_date = DATE '2017-12-31'
