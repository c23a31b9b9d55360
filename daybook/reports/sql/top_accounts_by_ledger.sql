-- The ten largest month-end balances of each ledger.
SELECT ledger_account, (row_number() OVER by_size)::INTEGER AS place, account_rk, balance_out_rub,
       balance_out_rub::DOUBLE / (sum(balance_out_rub) OVER ledger)::DOUBLE AS ledger_share,
       (sum(balance_out_rub) OVER by_size)::DOUBLE / (sum(balance_out_rub) OVER ledger)::DOUBLE AS cumulative_share
FROM {{typed_balances}}
WHERE on_date = DATE '2018-01-31' AND balance_out_rub > 0
WINDOW ledger AS (PARTITION BY ledger_account),
       by_size AS (PARTITION BY ledger_account ORDER BY balance_out_rub DESC, account_rk)
QUALIFY place <= 10
