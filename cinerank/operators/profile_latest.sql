-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH latest AS (
  SELECT user_id, favorite_movies, favorite_actors, average_watch_time, preferred_genres, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, preferred_genres DESC NULLS LAST,
        favorite_movies DESC NULLS LAST, average_watch_time DESC NULLS LAST, favorite_actors DESC NULLS LAST) AS rn
    FROM profiles) WHERE rn = 1)
SELECT * FROM latest
