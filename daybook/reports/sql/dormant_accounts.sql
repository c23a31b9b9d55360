-- Month-end balances of accounts without a leg in the month.
WITH leg AS MATERIALIZED {{plain_legs}},
earlier AS (SELECT account_rk, max(oper_date) AS last_posting_date FROM leg WHERE oper_date < DATE '2018-01-01' GROUP BY account_rk)
SELECT account_rk, balance_out, balance_out_rub, last_posting_date, (on_date - last_posting_date)::INTEGER AS idle_days
FROM {{backfill_balances}} LEFT JOIN earlier USING (account_rk)
WHERE on_date = DATE '2018-01-31' AND balance_out <> 0
  AND account_rk NOT IN (SELECT account_rk FROM leg WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')
