-- Every stretch of every document that has the length of some window, compared with every window.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
word AS (SELECT row_no, is_item, id, len(words) AS n, unnest(range(len(words))) AS start, unnest(words) AS word FROM split),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM word
),
item_window AS MATERIALIZED (SELECT id AS item_id, words FROM ahead WHERE is_item AND len(words) = least(n, 13)),
stretch AS (
    SELECT row_no, start, words[:size] AS words
    FROM ahead, (SELECT DISTINCT len(words) AS size FROM item_window) WHERE NOT is_item
),
hit AS (
    SELECT row_no, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR) FILTER (item_id IS NOT NULL)) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + len(words))) AS place FROM stretch JOIN item_window USING (words))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
       ifnull(20 * hit.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hit USING (row_no) WHERE NOT is_item
