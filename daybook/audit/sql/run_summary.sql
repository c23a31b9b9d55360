-- The runs per process and day.
SELECT process, started_at::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (status = 'END') AS ended, count(*) FILTER (status = 'ERROR') AS failed,
       count(*) FILTER (status = 'OPEN') AS unfinished,
       ifnull(sum(rows_affected) FILTER (status = 'END'), 0)::BIGINT AS rows_written,
       quantile_disc(duration_sec, 0.5) FILTER (status = 'END') AS median_sec,
       max(duration_sec) FILTER (status = 'END') AS max_sec
FROM {{run_pairs}}
GROUP BY process, run_day
