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
  SELECT l.*, r.averageRating, r.numVotes FROM loc l LEFT JOIN ratings r ON l.tconst = r.tconst)
SELECT tconst, primaryTitle, averageRating, numVotes FROM joined
