-- Each typed line of the trial balance against every day of every account in it.
WITH mart AS MATERIALIZED {{backfill_balances}},
member AS (
    SELECT account_rk, left(account_number, 5) AS ledger_account, char_type AS characteristic
    FROM md_account_d
    WHERE greatest(data_actual_date, DATE '2018-01-01') <= least(data_actual_end_date, DATE '2018-01-31')
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
),
account_day AS (
    SELECT account_rk, grid.ledger_account, characteristic, on_date, before, today.balance_out_rub AS after,
           today.balance_out IS NULL AS blank, char_type <> characteristic AS retyped,
           if(characteristic = 'А', 1, -1) * (ifnull(debet_amount_rub, 0) - ifnull(credit_amount_rub, 0)) AS movement
    FROM (FROM member, {{month_calendar}}) grid
    LEFT JOIN mart today USING (on_date, account_rk)
    LEFT JOIN (SELECT on_date + 1 AS on_date, account_rk, balance_out_rub AS before FROM mart) USING (on_date, account_rk)
    LEFT JOIN {{backfill_turnover}} USING (on_date, account_rk)
    LEFT JOIN {{accounts_in_force}} USING (on_date, account_rk)
),
account AS (
    SELECT ledger_account, characteristic, sum(movement) AS moved,
           sum(if(blank, ifnull(before, 0), 0)) AS dropped, sum(if(blank, movement, 0)) AS unbooked,
           sum(if(NOT blank AND retyped, movement + movement, 0)) AS retyped,
           sum(ifnull(before, 0) + movement - ifnull(after, 0)) AS difference
    FROM account_day
    GROUP BY account_rk, ledger_account, characteristic
)
SELECT ledger_account, characteristic, (balance_in_total + sum(moved))::DECIMAL(23,8) AS expected_rub, balance_out_total,
       sum(dropped + unbooked + retyped)::DECIMAL(23,8) AS difference_rub,
       sum(dropped)::DECIMAL(23,8) AS dropped_rub, sum(unbooked)::DECIMAL(23,8) AS unbooked_rub,
       sum(retyped)::DECIMAL(23,8) AS retyped_rub, count(*) FILTER (difference <> 0) AS accounts_off
FROM {{f101_report}} JOIN account USING (ledger_account, characteristic)
WHERE characteristic IN ('А', 'П')
GROUP BY ledger_account, characteristic, balance_in_total, balance_out_total
