-- Every leg of a day with a balance, with one window over each whole account.
WITH mart AS MATERIALIZED {{backfill_balances}},
numbered AS MATERIALIZED (
    SELECT l.*, ifnull(y.balance_out, 0) AS brought_forward,
           a.direction * if(side = 'debit', 1, -1) * ifnull(amount, 0) AS change,
           row_number() OVER (PARTITION BY l.account_rk
                              ORDER BY oper_date, side, counter_account_rk, amount NULLS FIRST) AS line_no
    FROM {{plain_legs}} l
    JOIN mart b ON b.account_rk = l.account_rk AND b.on_date = l.oper_date AND b.balance_out IS NOT NULL
    JOIN {{accounts_in_force}} a ON a.account_rk = l.account_rk AND a.on_date = l.oper_date
    LEFT JOIN mart y ON y.account_rk = l.account_rk AND y.on_date = l.oper_date - 1
)
SELECT account_rk, line_no, oper_date, side, counter_account_rk, amount,
       (brought_forward + sum(change) OVER (PARTITION BY account_rk, oper_date ORDER BY line_no))::DECIMAL(23,8) AS balance_after
FROM numbered
