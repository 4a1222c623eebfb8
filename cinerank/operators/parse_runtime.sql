-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT tconst, runtimeMinutes AS runtime_text, CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS runtime_value FROM movies
