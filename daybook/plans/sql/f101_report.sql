-- The month's trial balance by ledger account and type.
WITH classified AS (
    SELECT account_rk, left(account_number, 5) AS ledger_account, char_type AS characteristic, currency_code = '810' AS home
    FROM md_account_d
    WHERE greatest(data_actual_date, DATE '2018-01-01') <= least(data_actual_end_date, DATE '2018-01-31')
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
),
standing AS (
    SELECT account_rk, sum(balance_out_rub) FILTER (on_date = DATE '2017-12-31') AS opened,
           sum(balance_out_rub) FILTER (on_date = DATE '2018-01-31') AS ended
    FROM {{backfill_balances}} GROUP BY account_rk
),
moving AS (
    SELECT account_rk, sum(debet_amount_rub) AS deb, sum(credit_amount_rub) AS cre
    FROM {{backfill_turnover}} GROUP BY account_rk
),
figures AS (
    SELECT classified.*, ifnull(opened, 0) AS b_in, ifnull(deb, 0) AS t_deb, ifnull(cre, 0) AS t_cre, ifnull(ended, 0) AS b_out
    FROM classified LEFT JOIN standing USING (account_rk) LEFT JOIN moving USING (account_rk)
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, figures.characteristic,
       sum(if(home, b_in, 0))::DECIMAL(23,8) AS balance_in_rub,
       sum(if(home, 0, b_in))::DECIMAL(23,8) AS balance_in_val,
       sum(b_in)::DECIMAL(23,8) AS balance_in_total,
       sum(if(home, t_deb, 0))::DECIMAL(23,8) AS turn_deb_rub,
       sum(if(home, 0, t_deb))::DECIMAL(23,8) AS turn_deb_val,
       sum(t_deb)::DECIMAL(23,8) AS turn_deb_total,
       sum(if(home, t_cre, 0))::DECIMAL(23,8) AS turn_cre_rub,
       sum(if(home, 0, t_cre))::DECIMAL(23,8) AS turn_cre_val,
       sum(t_cre)::DECIMAL(23,8) AS turn_cre_total,
       sum(if(home, b_out, 0))::DECIMAL(23,8) AS balance_out_rub,
       sum(if(home, 0, b_out))::DECIMAL(23,8) AS balance_out_val,
       sum(b_out)::DECIMAL(23,8) AS balance_out_total
FROM figures LEFT JOIN {{chart_at_month_end}} USING (ledger_account)
GROUP BY chapter, ledger_account, figures.characteristic
