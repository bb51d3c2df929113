"""Reference SQL (DuckDB dialect) for the further analyses over the gold tables."""

from __future__ import annotations

from reelhouse.plans.star_sql import STAR_CTES, _missing, exact_mean, exact_stddev

RATED = "(SELECT f.*, d.primary_title, d.start_year, d.decade, d.runtime_minutes FROM relevant f JOIN dim_movie d USING (tconst))"

RATING_BY_GENRE_DECADE_SQL = STAR_CTES + f"""
, films AS (SELECT tconst, decade, average_rating FROM {RATED} r WHERE decade IS NOT NULL),
rows_g AS (SELECT b.genre, f.* FROM films f JOIN movie_genre_bridge b USING (tconst)),
with_genre AS (SELECT * FROM films WHERE tconst IN (SELECT tconst FROM movie_genre_bridge))
SELECT 'genre_decade' AS level, genre, decade, {exact_mean()} AS avg_rating, CAST(count(*) AS BIGINT) AS n_movies
FROM rows_g GROUP BY genre, decade
UNION ALL SELECT 'genre', genre, NULL, {exact_mean()}, CAST(count(*) AS BIGINT) FROM rows_g GROUP BY genre
UNION ALL SELECT 'decade', NULL, decade, {exact_mean()}, CAST(count(*) AS BIGINT) FROM with_genre GROUP BY decade
UNION ALL SELECT 'all', NULL, NULL, {exact_mean()}, CAST(count(*) AS BIGINT) FROM with_genre
"""

GENRE_COOCCURRENCE_SQL = STAR_CTES + """
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS n_movies,
  CAST(count(r.tconst) AS BIGINT) AS n_rated_above_floor
FROM movie_genre_bridge a JOIN movie_genre_bridge b ON a.tconst = b.tconst AND a.genre < b.genre
LEFT JOIN relevant r ON r.tconst = a.tconst
GROUP BY a.genre, b.genre
"""

TOP_MOVIES_PER_GENRE_SQL = STAR_CTES + f"""
SELECT genre, rank, tconst, primary_title, average_rating, num_votes FROM (
  SELECT b.genre, CAST(row_number() OVER (PARTITION BY b.genre ORDER BY r.average_rating DESC, r.num_votes DESC,
    r.tconst) AS INTEGER) AS rank, r.tconst, r.primary_title, r.average_rating, r.num_votes
  FROM {RATED} r JOIN movie_genre_bridge b USING (tconst)
) x WHERE rank <= 10
"""

DIRECTOR_GENRE_PROFILE_SQL = STAR_CTES + f"""
SELECT d.nconst, g.genre, CAST(count(*) AS BIGINT) AS n_movies, {exact_mean('r.average_rating')} AS avg_rating
FROM relevant r JOIN movie_genre_bridge g USING (tconst) JOIN movie_director_bridge d USING (tconst)
GROUP BY d.nconst, g.genre
"""

DIRECTOR_CAREER_SPAN_SQL = STAR_CTES + """
SELECT s.nconst, dd.primary_name, s.n_movies, s.n_dated, s.first_year, s.last_year,
  CAST(s.last_year - s.first_year AS INTEGER) AS span_years, s.n_rated
FROM (
  SELECT b.nconst, CAST(count(DISTINCT b.tconst) AS BIGINT) AS n_movies, CAST(count(m.start_year) AS BIGINT) AS n_dated,
    min(m.start_year) AS first_year, max(m.start_year) AS last_year, CAST(count(f.tconst) AS BIGINT) AS n_rated
  FROM movie_director_bridge b JOIN dim_movie m USING (tconst) LEFT JOIN fact_movie_ratings f USING (tconst)
  GROUP BY b.nconst
) s LEFT JOIN dim_director dd USING (nconst)
"""

RATING_PERCENTILE_IN_DECADE_SQL = STAR_CTES + f"""
SELECT tconst, decade, average_rating,
  CAST(percent_rank() OVER (PARTITION BY decade ORDER BY average_rating) AS DOUBLE) AS pct_rank
FROM {RATED} r WHERE decade IS NOT NULL
"""

GENRE_SHARE_BY_DECADE_SQL = STAR_CTES + """
, films AS (SELECT tconst, decade FROM dim_movie WHERE decade IS NOT NULL AND tconst IN (SELECT tconst FROM movie_genre_bridge)),
per_decade AS (SELECT decade, count(*) AS n FROM films GROUP BY decade)
SELECT f.decade, b.genre, CAST(count(*) AS BIGINT) AS n_movies, count(*) / max(p.n) AS share
FROM films f JOIN movie_genre_bridge b USING (tconst) JOIN per_decade p USING (decade)
GROUP BY f.decade, b.genre
"""

RUNTIME_BY_DECADE_SQL = STAR_CTES + """
SELECT decade, CAST(count(*) AS BIGINT) AS n_movies, avg(runtime_minutes) AS avg_runtime,
  CAST(quantile_disc(runtime_minutes, 0.5) AS INTEGER) AS median_runtime,
  min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime
FROM dim_movie WHERE decade IS NOT NULL AND runtime_minutes IS NOT NULL GROUP BY decade
"""

_WRITERS = f"""
writer_pairs AS (
  SELECT DISTINCT tconst, nconst FROM (
    SELECT tconst, unnest(string_split(writers, ',')) AS nconst FROM title_crew WHERE NOT {_missing('writers')}) w
  WHERE nconst <> ''
)
"""

DIRECTOR_WRITER_OVERLAP_SQL = STAR_CTES + "," + _WRITERS + f"""
, films AS (SELECT * FROM relevant WHERE tconst IN (SELECT tconst FROM movie_director_bridge)),
flagged AS (
  SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM movie_director_bridge d JOIN (
      SELECT tconst, unnest(string_split(writers, ',')) AS nconst FROM title_crew WHERE NOT {_missing('writers')}) w
      ON d.tconst = w.tconst AND d.nconst = w.nconst WHERE d.tconst = f.tconst)
    THEN 'writer_director' ELSE 'director_only' END AS film_group
  FROM films f
)
SELECT g.film_group, CAST(count(x.tconst) AS BIGINT) AS n_movies,
  CASE WHEN count(x.tconst) > 0 THEN {exact_mean('x.average_rating')} END AS avg_rating
FROM (VALUES ('writer_director'), ('director_only')) g(film_group) LEFT JOIN flagged x USING (film_group)
GROUP BY g.film_group
"""

WRITER_STATS_SQL = STAR_CTES + "," + _WRITERS + f"""
SELECT s.nconst, n.primary_name, s.n_movies, s.avg_rating, s.stddev_rating FROM (
  SELECT w.nconst, CAST(count(*) AS BIGINT) AS n_movies, {exact_mean('r.average_rating')} AS avg_rating,
    {exact_stddev('r.average_rating')} AS stddev_rating
  FROM relevant r JOIN writer_pairs w USING (tconst) GROUP BY w.nconst
) s LEFT JOIN names n USING (nconst)
"""

RUNTIME_CORRELATION_BY_GENRE_SQL = STAR_CTES + f"""
SELECT genre, CAST(count(*) AS BIGINT) AS n_pairs,
  CASE WHEN stddev_samp(runtime_minutes) > 0 AND stddev_samp(average_rating) > 0
    THEN covar_samp(runtime_minutes, average_rating) / (stddev_samp(runtime_minutes) * stddev_samp(average_rating)) END
    AS correlation
FROM {RATED} r JOIN movie_genre_bridge b USING (tconst) WHERE runtime_minutes IS NOT NULL
GROUP BY genre HAVING count(*) >= 50
"""

RATING_HISTOGRAM_SQL = STAR_CTES + """
SELECT CAST(floor(CAST(round(average_rating * 10) AS BIGINT) / 5) * 5 / 10 AS DOUBLE) AS bin_start,
  CAST(count(*) AS BIGINT) AS n_movies, CAST(count(*) FILTER (WHERE num_votes >= 1000) AS BIGINT) AS n_above_floor
FROM fact_movie_ratings GROUP BY 1
"""

VOTE_CONCENTRATION_SQL = STAR_CTES + """
, s AS (SELECT CAST(num_votes AS BIGINT) AS v, row_number() OVER (ORDER BY num_votes DESC) AS rk,
        row_number() OVER (ORDER BY num_votes) AS ra, count(*) OVER () AS n FROM fact_movie_ratings)
SELECT CAST(count(*) AS BIGINT) AS n_movies, CAST(coalesce(sum(v), 0) AS BIGINT) AS total_votes,
  CASE WHEN sum(v) > 0 THEN sum(v) FILTER (WHERE rk <= ceil(n / 100.0)) / sum(v) END AS top1pct_share,
  CASE WHEN sum(v) > 0 THEN sum(v * (2 * ra - n - 1)) / (max(n) * sum(v)) END AS gini
FROM s
"""

GENRE_VOTE_SHARE_SQL = STAR_CTES + f"""
, films AS (SELECT tconst, decade, CAST(num_votes AS BIGINT) AS v FROM {RATED} r WHERE decade IS NOT NULL),
per_decade AS (SELECT decade, sum(v) AS dv FROM films WHERE tconst IN (SELECT tconst FROM movie_genre_bridge) GROUP BY decade)
SELECT f.decade, b.genre, CAST(count(*) AS BIGINT) AS n_movies, CAST(sum(f.v) AS BIGINT) AS total_votes,
  CASE WHEN max(p.dv) > 0 THEN sum(f.v) / max(p.dv) END AS share
FROM films f JOIN movie_genre_bridge b USING (tconst) JOIN per_decade p USING (decade)
GROUP BY f.decade, b.genre
"""

DECADE_VOTE_QUARTILES_SQL = STAR_CTES + """
SELECT decade, CAST(count(*) AS BIGINT) AS n_movies,
  CAST(quantile_disc(num_votes, 0.25) AS INTEGER) AS q1_votes,
  CAST(quantile_disc(num_votes, 0.5) AS INTEGER) AS median_votes,
  CAST(quantile_disc(num_votes, 0.75) AS INTEGER) AS q3_votes
FROM fact_movie_ratings JOIN dim_movie USING (tconst) WHERE decade IS NOT NULL GROUP BY decade
"""

SECOND_FILM_CHANCE_SQL = STAR_CTES + """
, years AS (
  SELECT b.nconst, d.start_year AS year,
    max(CASE WHEN f.average_rating >= 7 THEN 2 WHEN f.average_rating < 7 THEN 1 ELSE 0 END) AS grade
  FROM movie_director_bridge b JOIN dim_movie d USING (tconst)
  LEFT JOIN (SELECT * FROM fact_movie_ratings WHERE num_votes >= 1000) f USING (tconst)
  WHERE d.start_year <= 2026 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER w AS place, lead(year) OVER w AS next FROM years WINDOW w AS (PARTITION BY nconst ORDER BY year)
),
careers AS (
  SELECT CASE grade WHEN 2 THEN 'high' WHEN 1 THEN 'lower' ELSE 'little_known' END AS debut,
    coalesce(next, 2026) - year AS followed, next IS NOT NULL AS returned
  FROM ranked WHERE place = 1
),
grid AS (SELECT debut, unnest(range(1, max(followed) + 1)) AS years FROM careers GROUP BY debut),
counts AS (
  SELECT g.debut, g.years, count(*) AS n_at_risk, count(*) FILTER (c.returned AND c.followed = g.years) AS n_returned
  FROM grid g JOIN careers c ON c.debut = g.debut AND c.followed >= g.years GROUP BY ALL
)
SELECT debut, CAST(years AS INTEGER) AS years, n_at_risk, n_returned,
  1 - product(1 - n_returned / n_at_risk) OVER (PARTITION BY debut ORDER BY years) AS share_returned
FROM counts
"""
