WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_count, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
