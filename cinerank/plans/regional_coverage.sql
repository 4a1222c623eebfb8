-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT region, count(*) AS "rows", count(DISTINCT titleId) AS titles,
       count(DISTINCT CASE WHEN titleId IN (SELECT tconst FROM movies) THEN titleId END) AS known_titles
FROM akas WHERE region IS NOT NULL GROUP BY region
