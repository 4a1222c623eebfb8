-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH seen AS (SELECT DISTINCT user_id, tconst, viewed_at FROM views),
dated AS (
  SELECT s.*, p.updated_at, p.preferred_genres, p.user_id IS NOT NULL AS in_force,
         row_number() OVER (PARTITION BY s.user_id, s.tconst, s.viewed_at
           ORDER BY p.updated_at DESC NULLS LAST, p.preferred_genres DESC NULLS LAST, p.favorite_movies DESC NULLS LAST,
                    p.average_watch_time DESC NULLS LAST, p.favorite_actors DESC NULLS LAST) AS rn
  FROM seen s LEFT JOIN profiles p ON p.user_id = s.user_id AND p.updated_at <= s.viewed_at)
SELECT d.user_id, d.tconst, d.viewed_at, d.updated_at, d.preferred_genres,
       CASE WHEN d.in_force AND m.tconst IS NOT NULL THEN
         coalesce(list_has_any(list_filter(string_split(regexp_replace(regexp_replace(d.preferred_genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '' AND t <> '\N'), list_filter(string_split(regexp_replace(regexp_replace(m.genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '' AND t <> '\N')), false) END AS fits
FROM dated d LEFT JOIN movies m ON d.tconst = m.tconst WHERE d.rn = 1
