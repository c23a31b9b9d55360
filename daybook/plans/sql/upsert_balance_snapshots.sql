-- The merged snapshots, each compared with the row that was stored.
SELECT n.* EXCLUDE (line_id),
       CASE WHEN o.account_rk IS NULL THEN 'inserted'
            WHEN (n.currency_rk, n.balance_out) IS DISTINCT FROM (o.currency_rk, o.balance_out) THEN 'updated'
            ELSE 'kept' END AS action
FROM {{loaded_snapshots}} n
LEFT JOIN ft_balance_f o ON o.on_date = n.on_date AND o.account_rk = n.account_rk
