-- Consecutive snapshots against the legs booked between them.
WITH pair AS (
    SELECT account_rk, lag(on_date) OVER w AS from_date, on_date AS to_date,
           lag(balance_out) OVER w AS earlier, balance_out AS reported
    FROM ft_balance_f WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)
    QUALIFY from_date IS NOT NULL
),
moved AS (
    SELECT pair.*,
           (SELECT ifnull(sum(if(side = 'debit', amount, -amount)), 0)::DECIMAL(23,8) FROM {{plain_legs}} l
            WHERE l.account_rk = pair.account_rk AND l.oper_date > from_date AND l.oper_date <= to_date) AS net,
           (SELECT unicode(arg_max(char_type, data_actual_date)) FROM md_account_d a
            WHERE a.account_rk = pair.account_rk AND data_actual_date <= to_date AND data_actual_end_date >= to_date) AS letter
    FROM pair
)
SELECT account_rk, from_date, to_date,
       (earlier + CASE letter WHEN 1040 THEN net WHEN 1055 THEN -net END)::DECIMAL(23,8) AS expected, reported,
       (reported - expected)::DECIMAL(23,8) AS difference,
       CASE WHEN difference = 0 THEN 'match' WHEN difference <> 0 THEN 'break' ELSE 'unchecked' END AS status
FROM moved
