WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
