-- Every START with the last closing event that belongs to it.
WITH opened AS (SELECT * FROM etl_log WHERE event = 'START'),
closing AS (
    SELECT *, ifnull(regexp_extract(string_split(extra, 'parent_log_id=')[2], '^[0-9]*'), '') AS parent
    FROM etl_log WHERE event IN ('END', 'ERROR')
),
claim AS (
    SELECT s.log_id AS start_id, c.* FROM opened s JOIN closing c ON try_cast(c.parent AS BIGINT) = s.log_id
    UNION ALL
    SELECT s.log_id, c.* FROM opened s JOIN closing c ON c.process = s.process AND c.started_at = s.started_at
    WHERE c.parent = ''
)
SELECT s.log_id, s.process,
       if(regexp_matches(s.extra, '^on_date=[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s.extra, 9, 4) <> '0000',
          try_cast(substr(s.extra, 9, 10) AS DATE), NULL) AS on_date,
       ifnull(c.event, 'OPEN') AS status, s.started_at, c.finished_at, c.rows_affected,
       ((epoch_us(c.finished_at) - epoch_us(s.started_at))::DECIMAL(24,0) * 0.000001)::DECIMAL(18,3) AS duration_sec,
       c.log_id AS closing_id
FROM opened s LEFT JOIN claim c ON c.start_id = s.log_id
QUALIFY row_number() OVER (PARTITION BY s.log_id ORDER BY c.log_id DESC) = 1
