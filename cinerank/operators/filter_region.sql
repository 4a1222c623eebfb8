-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT * FROM akas WHERE region = 'ES'
