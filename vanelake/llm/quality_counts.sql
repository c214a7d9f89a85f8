-- The counts of the quality report, restated for DuckDB.
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT place, position,
        list(word) OVER (
            PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS five
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
), repeated AS (
    SELECT place, position FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY place, five) > 1
), covered AS (
    SELECT place, count(DISTINCT position) AS n
    FROM (SELECT place, unnest(range(position, position + 5)) AS position FROM repeated)
    GROUP BY place
), lines AS (
    SELECT place, count(*) - count(DISTINCT line) AS n
    FROM (SELECT place, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY place
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (place) LEFT JOIN covered USING (place)
