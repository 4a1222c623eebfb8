-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH t AS (SELECT DISTINCT tconst, unnest(list_filter(string_split(regexp_replace(regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '')) AS token FROM movies)
SELECT * FROM (SELECT lower(token) AS folded, list_sort(list(DISTINCT token)) AS spellings, count(DISTINCT tconst) AS films
FROM t GROUP BY lower(token)) WHERE len(spellings) >= 2
