-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH first_title AS (
  SELECT titleId, ordering, title FROM (
    SELECT titleId, ordering, title,
           row_number() OVER (PARTITION BY titleId ORDER BY ordering ASC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM akas WHERE region = 'ES') WHERE rn = 1),
loc AS (
  SELECT m.tconst, f.title AS primaryTitle, m.originalTitle, m.runtimeMinutes, m.genres
  FROM movies m JOIN first_title f ON m.tconst = f.titleId),
joined AS (
  SELECT l.*, r.averageRating, r.numVotes FROM loc l LEFT JOIN ratings r ON l.tconst = r.tconst),
parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS rv FROM joined),
med AS (SELECT median(rv) AS m FROM parsed),
catalog_raw AS (
  SELECT tconst, primaryTitle, genres, string_split(regexp_replace(regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ',') AS genres_list,
         CAST(trunc(coalesce(rv, m)) AS INTEGER) AS runtimeMinutes, averageRating, numVotes,
         runtimeMinutes AS runtime_text
  FROM parsed, med
  WHERE genres IS NOT NULL AND regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') <> '' AND genres <> '\N'),
catalog AS (SELECT * FROM catalog_raw WHERE NOT list_has_any(genres_list, ['Documentary', 'Music']))
SELECT tconst, primaryTitle, genres, genres_list, runtimeMinutes, averageRating, numVotes FROM catalog
