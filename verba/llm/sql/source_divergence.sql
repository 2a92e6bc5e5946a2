-- Distances between the sources of a language, and the words that set each source apart.
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), langs AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, l.term, l.n AS lang_n, count(w.term)::HUGEINT AS n
    FROM groups g JOIN langs l USING (lang)
    LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = l.term
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2) // (sum(n) OVER g + 2 * count(*) OVER g) AS p,
           1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER g + 2 * count(*) OVER g) AS q
    FROM counts WINDOW g AS (PARTITION BY lang, source)
), found AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM groups g JOIN groups o ON o.lang = g.lang AND o.source != g.source
    LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
    LEFT JOIN shares b ON b.lang = g.lang AND b.source = o.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
