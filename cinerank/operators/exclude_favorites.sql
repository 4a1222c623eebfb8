-- DuckDB statement of the job result; see cinerank.sqlspec.
WITH first_title AS (
  SELECT titleId, ordering, title FROM (
    SELECT titleId, ordering, title,
           row_number() OVER (PARTITION BY titleId ORDER BY ordering ASC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM akas WHERE region = 'ES') WHERE rn = 1),
loc AS (
  SELECT m.tconst, f.title AS primaryTitle, m.originalTitle, m.runtimeMinutes, m.genres
  FROM movies m JOIN first_title f ON m.tconst = f.titleId),
joined AS (
  SELECT l.*, r.averageRating, r.numVotes FROM loc l LEFT JOIN ratings r ON l.tconst = r.tconst),
parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(runtimeMinutes, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS rv FROM joined),
med AS (SELECT median(rv) AS m FROM parsed),
catalog_raw AS (
  SELECT tconst, primaryTitle, genres, string_split(regexp_replace(regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ',') AS genres_list,
         CAST(trunc(coalesce(rv, m)) AS INTEGER) AS runtimeMinutes, averageRating, numVotes,
         runtimeMinutes AS runtime_text
  FROM parsed, med
  WHERE genres IS NOT NULL AND regexp_replace(genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') <> '' AND genres <> '\N'),
catalog AS (SELECT * FROM catalog_raw WHERE NOT list_has_any(genres_list, ['Documentary', 'Music'])),
latest AS (
  SELECT user_id, favorite_movies, favorite_actors, average_watch_time, preferred_genres, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, preferred_genres DESC NULLS LAST,
        favorite_movies DESC NULLS LAST, average_watch_time DESC NULLS LAST, favorite_actors DESC NULLS LAST) AS rn
    FROM profiles) WHERE rn = 1),
vocab AS (SELECT DISTINCT unnest(genres_list) AS label FROM catalog),
vocab_list AS (SELECT list(label) AS v FROM vocab),
viewers AS (
  SELECT user_id, average_watch_time AS w,
         list_sort(list_intersect(coalesce(list_distinct(string_split(regexp_replace(regexp_replace(preferred_genres, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ',')), []), (SELECT v FROM vocab_list))) AS U,
         coalesce(list_distinct(list_filter(string_split(regexp_replace(regexp_replace(favorite_movies, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*,[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]*', ',', 'g'), ','), lambda t: t <> '')), []) AS favs
  FROM latest),
items AS (SELECT *, list_sort(list_distinct(genres_list)) AS G FROM catalog),
pairs AS (
  SELECT v.user_id, v.w, v.U, v.favs, i.*,
         CASE WHEN len(v.U) = 0 THEN 0e0
              ELSE sqrt(CAST(len(list_intersect(v.U, i.G)) * len(list_intersect(v.U, i.G)) AS DOUBLE) / (len(v.U) * len(i.G))) END AS similarity
  FROM viewers v CROSS JOIN items i),
pool AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, tconst ASC,
                                 averageRating DESC NULLS LAST, numVotes DESC NULLS LAST) AS pool_rank
    FROM pairs) WHERE pool_rank <= 200)
SELECT user_id, CAST(pool_rank AS INTEGER) AS pool_rank, tconst, averageRating, similarity FROM pool WHERE NOT list_contains(favs, tconst)
