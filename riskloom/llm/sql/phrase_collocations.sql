WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
occurrences AS (
    SELECT lang, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: concat_ws(' ', words[i],
            if(size > 1, words[i + 1], NULL), if(size > 2, words[i + 2], NULL), if(size > 3, words[i + 3], NULL))
    )) AS phrase
    FROM pieces, range(1, 5) AS sizes(size)
),
counts AS (SELECT lang, phrase, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 30),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE contains(phrase, ' ')),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates)
),
scored AS (
    SELECT DISTINCT ON (cuts.lang, cuts.phrase) cuts.lang, cuts.phrase, cuts.a, heads.a AS l, tails.a AS r,
        (2000000::HUGEINT * cuts.a // (heads.a + tails.a))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    ORDER BY score, k
),
absorbing AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) USING (lang)
LEFT JOIN absorbing USING (lang, phrase)
WHERE longer IS NULL OR 100 * longer < 80 * a
QUALIFY rank <= 2000
