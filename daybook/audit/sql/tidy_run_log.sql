-- Per run, its START and its one closing event, whose text is in the standard form.
SELECT * FROM etl_log WHERE event = 'START'
UNION ALL
SELECT if(run.log_id = min(run.log_id) OVER (PARTITION BY closing_id), closing_id, -1 - run.log_id),
       s.process, s.object_name, c.event, s.started_at, c.finished_at, c.rows_affected,
       concat_ws('; ', nullif(regexp_extract(s.extra, '^(.*?)([; ]*(parent_log_id|sqlerrm)=|$)', 1, 's'), ''),
                 'parent_log_id=' || s.log_id,
                 if(c.event = 'END', concat('duration_sec=', duration_sec),
                    concat('sqlerrm=', regexp_extract(c.extra, 'sqlerrm=(.*)', 1, 's')))),
       c.created_at
FROM {{closed_runs}} run JOIN etl_log s USING (log_id) JOIN etl_log c ON c.log_id = closing_id
