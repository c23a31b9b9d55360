-- Every run with its outcome and duration.
SELECT * EXCLUDE (closing_id) FROM {{closed_runs}}
