-- What the job phrase_collocations returns, for DuckDB.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts
), subsumed AS (
    SELECT shorter.lang, shorter.words
    FROM (SELECT lang, f, unnest([words[1:2], words[2:3]]) AS part FROM counts WHERE len(words) = 3)
        AS longer
    JOIN counts shorter ON shorter.lang = longer.lang AND shorter.words = longer.part
    WHERE 100 * longer.f >= 50 * shorter.f
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l,
           tail.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    ANTI JOIN subsumed USING (lang, words)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
