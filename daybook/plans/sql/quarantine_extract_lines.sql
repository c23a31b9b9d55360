-- The rejected lines.
SELECT line_id, file_name, target_table, verdict AS reason, column_name
FROM {{judged_lines}}
WHERE verdict NOT IN ('header', 'accepted')
