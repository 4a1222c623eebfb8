-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH latest AS (
  SELECT user_id, favorite_movies, favorite_actors, average_watch_time, preferred_genres, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, preferred_genres DESC NULLS LAST,
        favorite_movies DESC NULLS LAST, average_watch_time DESC NULLS LAST, favorite_actors DESC NULLS LAST) AS rn
    FROM profiles) WHERE rn = 1),
favs AS (SELECT DISTINCT user_id, unnest(list_filter(string_split(regexp_replace(regexp_replace(favorite_movies, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '')) AS tconst FROM latest)
SELECT f.tconst, m.primaryTitle, count(DISTINCT f.user_id) AS users FROM favs f JOIN movies m ON f.tconst = m.tconst GROUP BY f.tconst, m.primaryTitle
