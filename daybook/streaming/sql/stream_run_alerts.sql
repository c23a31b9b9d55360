-- The runs that need attention once the whole log is known.
SELECT log_id, process, on_date, started_at, duration_sec,
       CASE status WHEN 'ERROR' THEN 'failed' WHEN 'OPEN' THEN 'unfinished' ELSE 'slow' END AS alert
FROM {{run_pairs}}
WHERE status <> 'END' OR duration_sec > 30
