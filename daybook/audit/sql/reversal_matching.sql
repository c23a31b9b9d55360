-- Number equal postings by date, and pair equal numbers of opposite directions.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount
                                 ORDER BY oper_date) AS pair_no
    FROM ft_posting_f
)
SELECT f.debet_account_rk, f.credit_account_rk, f.debet_amount, f.credit_amount, f.pair_no,
       f.oper_date AS forward_date, m.oper_date AS mirror_date, abs(f.oper_date - m.oper_date)::INTEGER AS days_apart
FROM numbered f
JOIN numbered m ON m.debet_account_rk = f.credit_account_rk AND m.credit_account_rk = f.debet_account_rk
               AND m.debet_amount = f.credit_amount AND m.credit_amount = f.debet_amount AND m.pair_no = f.pair_no
WHERE f.debet_account_rk < f.credit_account_rk
