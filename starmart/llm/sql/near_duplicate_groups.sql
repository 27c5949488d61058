WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY ALL
), intersections AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), similar_pairs AS (
    SELECT i.doc_id, other_id
    FROM intersections i JOIN set_sizes a ON a.doc_id = i.doc_id JOIN set_sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT r.doc_id, p.other_id FROM reachable r JOIN similar_pairs p ON p.doc_id = r.reached_id
)
SELECT doc_id, n_shingles,
    (SELECT min(reached_id) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM similar_pairs p WHERE p.doc_id = s.doc_id) AS n_links
FROM set_sizes s
