-- How each source's vocabulary differs from the other sources of its language (part pair), and the terms that
-- tell it most from the whole language (part term). Shares are whole numbers out of 1,000,000,000.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM documents
), words AS (
    SELECT doc, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sizes AS (
    SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), cells AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n,
           sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, cells.n,
           (1 + 1000000000::HUGEINT * (cells.n + 1) // (total + v))::HUGEINT AS p,
           (1 + 1000000000::HUGEINT * (lang_n + 1) // (sizes.n + v))::HUGEINT AS q
    FROM cells JOIN sizes USING (lang)
), found AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item,
           coalesce((SELECT sum((a.p - b.p) * (a.p - b.p) // b.p) FROM shares a JOIN shares b USING (lang, term)
                     WHERE a.lang = g.lang AND a.source = g.source AND b.source = o.source), 0)::BIGINT AS value
    FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found
)
SELECT lang, source, part, item, value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
