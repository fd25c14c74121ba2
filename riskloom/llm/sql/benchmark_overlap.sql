WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), windows AS (
    SELECT id::VARCHAR AS item_id, place, size, words[place:place + size - 1] AS passage
    FROM (SELECT *, least(len(words), 10) AS size, generate_subscripts(words, 1) AS place FROM texts WHERE is_item)
    WHERE place + size - 1 <= len(words)
), passages AS (
    SELECT id AS doc_id, size, generate_subscripts(words, 1) AS place,
        unnest([words[first:first + size - 1] FOR first IN range(1, len(words) + 1)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), occurrences AS (
    SELECT doc_id, item_id, size, p.place, p.place - w.place AS diagonal,
        p.place - row_number() OVER (PARTITION BY doc_id, item_id, p.place - w.place ORDER BY p.place) AS run
    FROM passages p JOIN windows w USING (size, passage)
), hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + size))))) AS n_hit,
        list_sort(list(DISTINCT item_id)) AS items, max(match_length) AS longest_match
    FROM (SELECT *, size - 1 + count(*) OVER (PARTITION BY doc_id, item_id, diagonal, run) AS match_length FROM occurrences)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN hits ON doc_id = id WHERE NOT is_item
