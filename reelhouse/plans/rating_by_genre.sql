-- Mean rating and film count per genre for films with at least :min_votes
-- votes, for genres with at least :min_group_size such films, best first.
-- The mean is exact: ratings are summed as integer tenths and rounded half
-- up to hundredths with integer division.
SELECT
  b.genre AS genre,
  CAST((20 * SUM(CAST(ROUND(f.average_rating * 10) AS BIGINT)) + COUNT(*)) DIV (2 * COUNT(*)) AS DOUBLE) / 100
    AS avg_rating,
  COUNT(*) AS n_movies
FROM fact_movie_ratings AS f
JOIN bridge_movie_genre AS b USING (tconst)
WHERE f.num_votes >= :min_votes
GROUP BY b.genre
HAVING COUNT(*) >= :min_group_size
ORDER BY avg_rating DESC, genre ASC
