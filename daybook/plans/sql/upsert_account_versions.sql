-- The merged account versions, each compared with the row that was stored.
SELECT n.* EXCLUDE (change_id),
       CASE WHEN o.account_rk IS NULL THEN 'inserted'
            WHEN (n.data_actual_end_date, n.account_number, n.char_type, n.currency_rk, n.currency_code)
                 IS DISTINCT FROM (o.data_actual_end_date, o.account_number, o.char_type, o.currency_rk, o.currency_code)
            THEN 'updated'
            ELSE 'kept' END AS action
FROM {{corrected_accounts}} n
LEFT JOIN md_account_d o ON o.data_actual_date = n.data_actual_date AND o.account_rk = n.account_rk
