-- Per document: its five-word shingles, and the least id that links of Jaccard similarity 0.8 lead to.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, size, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                              lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
        FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place))
    WHERE place = 0 OR place + 5 <= size
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
