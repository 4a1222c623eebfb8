-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT tconst, count(*) AS "rows" FROM ratings WHERE tconst NOT IN (SELECT tconst FROM movies) GROUP BY tconst
