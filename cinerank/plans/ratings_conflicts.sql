-- DuckDB statement of the job result; see cinerank.sqlspec.
SELECT * FROM (
  SELECT tconst, count(*) AS "rows", count(DISTINCT (averageRating, numVotes)) AS versions,
         min(averageRating) AS min_rating, max(averageRating) AS max_rating
  FROM ratings GROUP BY tconst) WHERE versions >= 2
