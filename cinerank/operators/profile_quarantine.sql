-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT * FROM (
  SELECT user_id, updated_at, list_filter([
    CASE WHEN favorite_movies IS NULL OR regexp_replace(favorite_movies, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') = '' THEN 'no_favorites' END,
    CASE WHEN preferred_genres IS NULL OR regexp_replace(preferred_genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') = '' THEN 'no_genres' END,
    CASE WHEN average_watch_time IS NULL THEN 'no_watch_time' END,
    CASE WHEN average_watch_time < 60 OR average_watch_time > 180 THEN 'odd_watch_time' END], lambda x: x IS NOT NULL) AS issues
  FROM profiles) WHERE len(issues) > 0
