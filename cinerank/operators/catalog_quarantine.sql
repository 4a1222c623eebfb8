-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH es AS (SELECT DISTINCT titleId FROM akas WHERE region = 'ES')
SELECT * FROM (
  SELECT m.tconst,
         CASE WHEN es.titleId IS NULL THEN 'no_regional_title'
              WHEN m.genres IS NULL OR regexp_replace(m.genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') = '' OR m.genres = '\N' THEN 'missing_genres'
              WHEN list_has_any(string_split(regexp_replace(regexp_replace(m.genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), ['Documentary', 'Music']) THEN 'excluded_label' END AS reason
  FROM movies m LEFT JOIN es ON m.tconst = es.titleId) WHERE reason IS NOT NULL
