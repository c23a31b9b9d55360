-- Every window of 50 words, spelled out, against the first document that has it.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word AS (SELECT row_no, doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
passage AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM word
),
judged AS (SELECT *, place + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passage),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
kept AS (SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM covered WHERE NOT removed GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - ifnull(n_kept, 0) AS n_removed, sha256(ifnull(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
