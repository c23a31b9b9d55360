-- A gap opens on an uncovered day after a version's end and lasts until the next start.
WITH v AS (SELECT * FROM {{dimension_intervals}} WHERE start_date <= last_day),
uncovered AS (
    SELECT DISTINCT source_table, entity_id, last_day + 1 AS gap_from
    FROM v
    WHERE NOT EXISTS (SELECT 1 FROM v c WHERE c.source_table = v.source_table AND c.entity_id = v.entity_id
                                          AND v.last_day + 1 BETWEEN c.start_date AND c.last_day)
)
SELECT source_table, entity_id, gap_from, min(start_date) - 1 AS gap_to, (min(start_date) - gap_from)::INTEGER AS gap_days
FROM uncovered JOIN v USING (source_table, entity_id)
WHERE start_date > gap_from
GROUP BY source_table, entity_id, gap_from
