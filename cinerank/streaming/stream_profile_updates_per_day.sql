-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT CAST(updated_at AS DATE) AS day, count(*) AS versions, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM profiles) GROUP BY 1
