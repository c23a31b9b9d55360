-- Reversed versions, and those that share days with any earlier one, compared pair by pair.
WITH v AS {{dimension_intervals}}
SELECT source_table, entity_id, start_date, end_date, 'reversed' AS fault, NULL::DATE AS overlap_end
FROM v WHERE last_day < start_date
UNION ALL
SELECT source_table, entity_id, v.start_date, v.end_date, 'overlap', max(least(v.last_day, e.last_day))
FROM v JOIN v e USING (source_table, entity_id)
WHERE v.start_date <= v.last_day AND e.start_date < v.start_date AND e.last_day >= v.start_date
GROUP BY source_table, entity_id, v.start_date, v.end_date
