WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, total, coalesce(used, 0) AS used
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM words GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, used,
        (1 + 1000000000::HUGEINT * (used + 1) // sum(used + 1) OVER (PARTITION BY lang, source))::BIGINT AS p,
        (1 + 1000000000::HUGEINT * (total + 1) // sum(total + 1) OVER (PARTITION BY lang, source))::BIGINT AS q
    FROM counts
),
distances AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
pairs AS (
    SELECT lang, own.source, other.source AS item
    FROM sources AS own JOIN sources AS other USING (lang)
    WHERE own.source <> other.source
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
