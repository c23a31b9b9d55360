-- The exact similarity of every two documents that share a shingle, and what the links reach.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word AS (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
shingle AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM word QUALIFY place + least(n, 5) <= n
),
sized AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingle GROUP BY doc_id),
link AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingle a JOIN shingle b USING (shingle) GROUP BY ALL)
    JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN link ON one = reached
)
SELECT doc_id, ifnull(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sized USING (doc_id) GROUP BY doc_id
