-- Each language's 2000 strongest collocations, from a count of every phrase of up to five words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[first:first + size - 1] AS words, count(*) AS occurrences
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces))
    GROUP BY ALL HAVING occurrences >= 100
), languages AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), maximal AS (
    SELECT lang, words, occurrences AS a, unnest(range(1, len(words)))::INTEGER AS cut
    FROM counts own
    WHERE NOT EXISTS (
        SELECT 1 FROM counts longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words)
          AND longer.occurrences >= own.occurrences
          AND contains(' ' || array_to_string(longer.words, ' ') || ' ',
                       ' ' || array_to_string(own.words, ' ') || ' '))
), weakest AS (
    SELECT m.lang, array_to_string(m.words, ' ') AS phrase, a, head.occurrences AS l,
           tail.occurrences AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score, cut
    FROM maximal m
    JOIN languages USING (lang)
    JOIN counts head ON head.lang = m.lang AND head.words = m.words[:cut]
    JOIN counts tail ON tail.lang = m.lang AND tail.words = m.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY m.lang, m.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       * EXCLUDE (lang)
FROM weakest QUALIFY rank <= 2000
