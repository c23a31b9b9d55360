-- The merged rates, each compared with the row that was stored.
SELECT n.*,
       CASE WHEN o.currency_rk IS NULL THEN 'inserted'
            WHEN (n.data_actual_end_date, n.reduced_cource, n.code_iso_num)
                 IS DISTINCT FROM (o.data_actual_end_date, o.reduced_cource, o.code_iso_num) THEN 'updated'
            ELSE 'kept' END AS action
FROM {{corrected_rates}} n
LEFT JOIN md_exchange_rate_d o ON o.data_actual_date = n.data_actual_date AND o.currency_rk = n.currency_rk
