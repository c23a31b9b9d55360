-- Cut each history at every start and end, take the version in force per piece, and join equal neighbours.
WITH v AS (SELECT * FROM md_account_d WHERE data_actual_date <= data_actual_end_date),
piece AS (
    SELECT account_rk, cut AS first_day, lead(cut) OVER (PARTITION BY account_rk ORDER BY cut) - 1 AS last_day
    FROM (SELECT account_rk, data_actual_date AS cut FROM v UNION SELECT account_rk, data_actual_end_date + 1 FROM v)
),
held AS (
    SELECT piece.*, account_number, char_type, currency_rk, currency_code
    FROM piece JOIN v USING (account_rk)
    WHERE first_day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY account_rk, first_day ORDER BY data_actual_date DESC) = 1
),
numbered AS (
    SELECT *, last_day - sum(last_day - first_day + 1) OVER (
                  PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY first_day
              )::INTEGER AS run
    FROM held
)
SELECT min(first_day) AS data_actual_date, max(last_day) AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code
FROM numbered
GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
