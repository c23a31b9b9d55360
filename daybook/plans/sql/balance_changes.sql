-- How the balance mart in "restated" differs from the month's backfill.
SELECT on_date, account_rk,
       CASE WHEN o.account_rk IS NULL THEN 'added' WHEN n.account_rk IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
FROM {{backfill_balances}} o FULL JOIN restated n USING (on_date, account_rk)
WHERE (o.account_rk, o.balance_out, o.balance_out_rub) IS DISTINCT FROM (n.account_rk, n.balance_out, n.balance_out_rub)
