-- Each balance date against every successful run that it builds on.
WITH ended AS MATERIALIZED (SELECT * FROM {{run_pairs}} WHERE status = 'END' AND finished_at IS NOT NULL),
dated AS (
    SELECT b.on_date, max(b.finished_at) AS balance_at,
           (SELECT max(i.finished_at) FROM ended i
            WHERE i.process = 'seed_balance_2017_12_31'
               OR (i.process = 'fill_account_turnover_f' AND i.on_date <= b.on_date)
               OR (i.process = 'fill_account_balance_f' AND i.on_date < b.on_date)) AS inputs_at
    FROM ended b WHERE b.process = 'fill_account_balance_f' AND b.on_date IS NOT NULL
    GROUP BY b.on_date
)
SELECT *, ifnull(inputs_at > balance_at, false) AS stale FROM dated
