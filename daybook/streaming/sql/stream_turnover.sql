-- The stream ends where one batch over all postings would.
SELECT * FROM {{turnover_of_all_dates}}
