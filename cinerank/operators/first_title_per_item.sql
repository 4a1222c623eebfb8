-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH first_title AS (
  SELECT titleId, ordering, title FROM (
    SELECT titleId, ordering, title,
           row_number() OVER (PARTITION BY titleId ORDER BY ordering ASC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM akas WHERE region = 'ES') WHERE rn = 1)
SELECT titleId, ordering, title FROM first_title
