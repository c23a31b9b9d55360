-- For every day on which an account has a leg: the ledger, currency and rate in force.
WITH version AS (
    SELECT used.oper_date, used.account_rk, left(a.account_number, 5) AS ledger_account, a.currency_rk
    FROM (SELECT DISTINCT oper_date, account_rk FROM {{plain_legs}}) used
    LEFT JOIN md_account_d a
           ON a.account_rk = used.account_rk
          AND a.data_actual_date <= used.oper_date AND a.data_actual_end_date >= used.oper_date
    QUALIFY row_number() OVER (PARTITION BY used.oper_date, used.account_rk ORDER BY a.data_actual_date DESC) = 1
),
quote AS (
    SELECT days.oper_date, r.currency_rk, r.reduced_cource
    FROM (SELECT DISTINCT oper_date FROM ft_posting_f) days
    JOIN {{closed_rates}} r ON r.first_day <= days.oper_date AND r.last_day >= days.oper_date
    QUALIFY row_number() OVER (PARTITION BY days.oper_date, r.currency_rk ORDER BY r.first_day DESC) = 1
)
SELECT version.*, ifnull(quote.reduced_cource, 1)::DECIMAL(14,8) AS rate
FROM version LEFT JOIN quote USING (oper_date, currency_rk)
