-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH v AS (
  SELECT user_id, tconst, viewed_at, greatest(coalesce(minutes, 0), 0) AS minutes,
         viewed_at + to_minutes(CAST(greatest(coalesce(minutes, 0), 0) AS INTEGER)) AS ended
  FROM (SELECT DISTINCT * FROM views)),
opened AS (
  SELECT a.*, NOT EXISTS (
    SELECT 1 FROM v b WHERE b.user_id = a.user_id AND b.viewed_at < a.viewed_at
      AND b.ended + INTERVAL 2 HOUR > a.viewed_at) AS opens
  FROM v a),
placed AS (
  SELECT *, max(CASE WHEN opens THEN viewed_at END) OVER (
    PARTITION BY user_id ORDER BY viewed_at RANGE UNBOUNDED PRECEDING) AS session_start
  FROM opened)
SELECT user_id, session_start, max(ended) AS session_end, count(*) AS views, count(DISTINCT tconst) AS films,
       CAST(sum(minutes) AS BIGINT) AS minutes
FROM placed GROUP BY user_id, session_start
