-- The stream ends where one merge of all changes would.
SELECT * FROM {{corrected_accounts}}
