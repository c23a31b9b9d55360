-- The turnover mart with the feed, but for three days from which it was withdrawn.
SELECT * FROM {{turnover_with_feed}} WHERE on_date NOT BETWEEN DATE '2018-01-13' AND DATE '2018-01-15'
UNION ALL
SELECT * FROM {{backfill_turnover}} WHERE on_date BETWEEN DATE '2018-01-13' AND DATE '2018-01-15'
