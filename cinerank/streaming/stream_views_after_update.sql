-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT DISTINCT p.user_id, p.updated_at, v.tconst, v.viewed_at
FROM profiles p JOIN views v
  ON p.user_id = v.user_id AND v.viewed_at >= p.updated_at AND v.viewed_at < p.updated_at + INTERVAL 168 HOUR
