-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH v AS (
  SELECT x.user_id, x.tconst, m.titleType, CAST(date_trunc('month', x.viewed_at) AS DATE) AS month,
         coalesce(list_distinct(list_filter(string_split(regexp_replace(regexp_replace(m.genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '' AND t <> '\N')), []) AS labels
  FROM (SELECT DISTINCT * FROM views) x JOIN movies m ON x.tconst = m.tconst),
by_genre AS (SELECT *, unnest(labels) AS genre FROM v)
SELECT titleType, genre, month, count(*) AS views, count(DISTINCT tconst) AS films, count(DISTINCT user_id) AS viewers
FROM by_genre GROUP BY GROUPING SETS ((titleType, genre, month), (titleType, genre), (genre, month), (genre))
UNION ALL
SELECT titleType, NULL, month, count(*), count(DISTINCT tconst), count(DISTINCT user_id)
FROM v GROUP BY CUBE (titleType, month) HAVING count(*) > 0
