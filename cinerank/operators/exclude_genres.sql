-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT tconst, genres FROM movies WHERE genres IS NOT NULL AND NOT list_has_any(string_split(regexp_replace(regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), ['Documentary', 'Music'])
