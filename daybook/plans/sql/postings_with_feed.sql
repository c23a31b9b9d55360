-- The booked postings and the late ones.
SELECT * FROM ft_posting_f
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, entered_at) FROM {{complete_messages}}
