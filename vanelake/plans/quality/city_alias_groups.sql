WITH RECURSIVE links AS (
    SELECT city, name, count(*) AS answers FROM fitting_messages
    WHERE city <> '' AND name <> ''
    GROUP BY ALL
), steps AS (
    SELECT city AS a, name AS b FROM links UNION SELECT name, city FROM links
), reached AS (
    SELECT a AS label, a AS other FROM steps
    UNION
    SELECT label, b FROM reached JOIN steps ON a = other
)
SELECT label, first(other ORDER BY answers DESC NULLS LAST, other) AS canonical_name,
    count(*) AS group_size
FROM reached
LEFT JOIN (SELECT name AS other, sum(answers) AS answers FROM links GROUP BY 1) USING (other)
GROUP BY label
