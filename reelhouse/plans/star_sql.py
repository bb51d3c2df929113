"""Reference SQL (DuckDB dialect) for the silver and gold builds and the questions.

These statements restate, over the raw tables registered as views under
their own names, what each build and question returns. The test suite runs
them in DuckDB and compares with the Spark jobs. ``STAR_CTES`` defines the
silver and gold tables as common table expressions; each query constant is a
full statement that starts with them.
"""

from __future__ import annotations

SENTINEL = "chr(92) || 'N'"


def _int32(x: str) -> str:
    """Text to a 32-bit integer: optional spaces and sign, digits; else NULL."""
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') THEN "
        f"(CASE WHEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS HUGEINT) "
        f"BETWEEN -2147483648 AND 2147483647 THEN "
        f"CAST(TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS HUGEINT) AS INTEGER) END) END"
    )


def _decimal(x: str) -> str:
    """Text to a double: plain decimal with optional spaces, or NaN; else NULL."""
    pat = "'^\\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)|NaN)\\s*$'"
    return f"CASE WHEN regexp_matches({x}, {pat}) THEN TRY_CAST(regexp_extract({x}, {pat}, 1) AS DOUBLE) END"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = {SENTINEL})"


def exact_mean(x: str = "average_rating") -> str:
    """Mean of one-decimal values rounded half up to 2 decimals, exact."""
    return (
        f"CAST(((20 * SUM(CAST(ROUND({x} * 10) AS HUGEINT)) + COUNT({x})) // (2 * COUNT({x}))) AS DOUBLE) / 100"
    )


def exact_stddev(x: str = "average_rating") -> str:
    """Sample deviation of one-decimal values rounded half up to 2 decimals, exact."""
    u = f"CAST(ROUND({x} * 10) AS HUGEINT)"
    n = f"CAST(COUNT({x}) AS HUGEINT)"
    d = f"({n} * SUM({u} * {u}) - SUM({u}) * SUM({u}))"
    m = f"({n} * ({n} - 1))"
    est = f"CAST(FLOOR(10 * SQRT(CAST({d} AS DOUBLE) / CAST({m} AS DOUBLE)) + 0.5) AS HUGEINT)"

    def fits(mm: str) -> str:
        return f"(({mm}) <= 0 OR (2 * ({mm}) - 1) * (2 * ({mm}) - 1) * {m} <= 400 * {d})"

    return (
        f"CASE WHEN COUNT({x}) < 2 THEN NULL "
        f"WHEN NOT {fits(est)} THEN CAST({est} - 1 AS DOUBLE) / 100 "
        f"WHEN {fits(est + ' + 1')} THEN CAST({est} + 1 AS DOUBLE) / 100 "
        f"ELSE CAST({est} AS DOUBLE) / 100 END"
    )


STAR_CTES = f"""
WITH
raw_films AS (
  SELECT tconst, primaryTitle, startYear, runtimeMinutes,
    CASE WHEN {_missing('startYear')} THEN NULL ELSE {_int32('startYear')} END AS year,
    CASE WHEN {_missing('runtimeMinutes')} THEN NULL ELSE {_int32('runtimeMinutes')} END AS runtime,
    CASE WHEN {_missing('genres')} THEN NULL ELSE genres END AS genres
  FROM title_basics WHERE titleType = 'movie'
),
films_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY primaryTitle DESC NULLS LAST,
    year DESC NULLS LAST, runtime DESC NULLS LAST, genres DESC NULLS LAST) AS rn
  FROM raw_films
),
movies AS (
  SELECT tconst, primaryTitle AS primary_title, year AS startYear, runtime AS runtimeMinutes, genres
  FROM films_ranked
  WHERE rn = 1 AND (year IS NULL OR year BETWEEN 1874 AND 2027)
    AND (runtime IS NULL OR runtime BETWEEN 1 AND 800)
),
raw_ratings AS (
  SELECT tconst, averageRating, numVotes,
    {_decimal('averageRating')} AS rating, {_int32('numVotes')} AS votes
  FROM title_ratings
),
ratings_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST) AS rn
  FROM raw_ratings
),
ratings AS (
  SELECT tconst, rating AS average_rating, votes AS num_votes FROM ratings_ranked
  WHERE rn = 1 AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 10
    AND votes IS NOT NULL AND votes >= 0
),
genre_items AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM movies WHERE genres IS NOT NULL
),
movie_genre_bridge AS (SELECT DISTINCT tconst, genre FROM genre_items),
director_items AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew
  WHERE NOT {_missing('directors')} AND tconst IN (SELECT tconst FROM movies)
),
movie_director_bridge AS (SELECT DISTINCT tconst, nconst FROM director_items),
names AS (SELECT nconst, max(primaryName) AS primary_name FROM name_basics GROUP BY nconst),
dim_movie AS (
  SELECT tconst, primary_title, startYear AS start_year,
    CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, runtimeMinutes AS runtime_minutes
  FROM movies
),
dim_director AS (
  SELECT d.nconst, n.primary_name
  FROM (SELECT DISTINCT nconst FROM movie_director_bridge) d LEFT JOIN names n USING (nconst)
),
fact_movie_ratings AS (
  SELECT tconst, average_rating, num_votes FROM ratings WHERE tconst IN (SELECT tconst FROM dim_movie)
),
relevant AS (SELECT * FROM fact_movie_ratings WHERE num_votes >= 1000)
"""

CLEAN_MOVIES_SQL = STAR_CTES + "SELECT * FROM movies"
CLEAN_RATINGS_SQL = STAR_CTES + "SELECT * FROM ratings"
BUILD_GENRE_BRIDGE_SQL = STAR_CTES + "SELECT * FROM movie_genre_bridge"
BUILD_DIRECTOR_BRIDGE_SQL = STAR_CTES + "SELECT * FROM movie_director_bridge"
CLEAN_NAMES_SQL = STAR_CTES + "SELECT * FROM names"
BUILD_DIM_MOVIE_SQL = STAR_CTES + "SELECT * FROM dim_movie"
BUILD_DIM_DIRECTOR_SQL = STAR_CTES + "SELECT * FROM dim_director"
BUILD_FACT_MOVIE_RATINGS_SQL = STAR_CTES + "SELECT * FROM fact_movie_ratings"
PUBLISH_GOLD_BRIDGES_SQL = STAR_CTES + """
SELECT 'bridge_movie_genre' AS bridge, tconst, genre AS member FROM movie_genre_bridge
UNION ALL
SELECT 'bridge_movie_director' AS bridge, tconst, nconst AS member FROM movie_director_bridge
"""
TABLE_PREVIEW_SQL = STAR_CTES + "SELECT * FROM dim_movie ORDER BY tconst LIMIT 5"

RATING_BY_GENRE_SQL = STAR_CTES + f"""
SELECT genre, {exact_mean()} AS avg_rating, CAST(COUNT(*) AS BIGINT) AS n_movies
FROM relevant JOIN movie_genre_bridge USING (tconst)
GROUP BY genre HAVING COUNT(*) >= 50
ORDER BY avg_rating DESC, genre
"""

RUNTIME_RATING_CORRELATION_SQL = STAR_CTES + """
SELECT
  CASE WHEN count(*) >= 2 AND stddev_samp(runtime_minutes) > 0 AND stddev_samp(average_rating) > 0
       THEN covar_samp(runtime_minutes, average_rating)
            / (stddev_samp(runtime_minutes) * stddev_samp(average_rating)) END AS correlation,
  CAST(count(*) AS BIGINT) AS n_pairs
FROM relevant JOIN dim_movie USING (tconst)
WHERE runtime_minutes IS NOT NULL
"""

RATING_BY_RUNTIME_BAND_SQL = STAR_CTES + f"""
SELECT runtime_bucket, {exact_mean()} AS avg_rating, CAST(COUNT(*) AS BIGINT) AS n_movies
FROM (
  SELECT average_rating,
    CASE WHEN runtime_minutes < 60 THEN '< 60 min' WHEN runtime_minutes < 90 THEN '60–89 min'
         WHEN runtime_minutes < 120 THEN '90–119 min' WHEN runtime_minutes < 150 THEN '120–149 min'
         ELSE '150+ min' END AS runtime_bucket,
    CASE WHEN runtime_minutes < 60 THEN 0 WHEN runtime_minutes < 90 THEN 1
         WHEN runtime_minutes < 120 THEN 2 WHEN runtime_minutes < 150 THEN 3 ELSE 4 END AS band
  FROM relevant JOIN dim_movie USING (tconst) WHERE runtime_minutes IS NOT NULL
) t
GROUP BY runtime_bucket, band
ORDER BY avg_rating, band
"""

DIRECTOR_STATS_CTE = f""",
director_stats AS (
  SELECT s.nconst, d.primary_name, s.n_movies, s.avg_rating, s.stddev_rating
  FROM (
    SELECT nconst, CAST(COUNT(*) AS BIGINT) AS n_movies, {exact_mean()} AS avg_rating,
      {exact_stddev()} AS stddev_rating
    FROM relevant JOIN movie_director_bridge USING (tconst) GROUP BY nconst
  ) s LEFT JOIN dim_director d USING (nconst)
)
"""

DIRECTOR_STATS_SQL = STAR_CTES + DIRECTOR_STATS_CTE + "SELECT * FROM director_stats"

DIRECTOR_COHORTS_SQL = STAR_CTES + DIRECTOR_STATS_CTE + """
SELECT c.cohort,
  CASE WHEN count(s.avg_rating) > 0 THEN CAST(((2 * SUM(CAST(ROUND(s.avg_rating * 100) AS HUGEINT)) + count(s.avg_rating))
       // (2 * count(s.avg_rating))) AS DOUBLE) / 100 END AS mean_of_means,
  CASE WHEN count(s.stddev_rating) > 0 THEN CAST(((2 * SUM(CAST(ROUND(s.stddev_rating * 100) AS HUGEINT)) + count(s.stddev_rating))
       // (2 * count(s.stddev_rating))) AS DOUBLE) / 100 END AS mean_stddev,
  CAST(count(s.nconst) AS BIGINT) AS n_directors
FROM (VALUES ('prolific'), ('occasional')) c(cohort)
LEFT JOIN (SELECT *, CASE WHEN n_movies >= 5 THEN 'prolific' ELSE 'occasional' END AS cohort FROM director_stats) s
  USING (cohort)
GROUP BY c.cohort
"""

TOP_DIRECTORS_SQL = STAR_CTES + DIRECTOR_STATS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, nconst) AS INTEGER) AS rank,
  nconst, primary_name, n_movies, avg_rating, stddev_rating
FROM director_stats WHERE n_movies >= 5
ORDER BY avg_rating DESC, nconst LIMIT 15
"""

RATING_BY_DECADE_SQL = STAR_CTES + f"""
SELECT decade, {exact_mean()} AS avg_rating, CAST(COUNT(*) AS BIGINT) AS n_movies
FROM relevant JOIN dim_movie USING (tconst) WHERE decade IS NOT NULL
GROUP BY decade ORDER BY decade
"""

POPULARITY_CORRELATION_SQL = STAR_CTES + """
SELECT
  CASE WHEN count(*) >= 2 AND stddev_samp(ln(1 + num_votes)) > 0 AND stddev_samp(average_rating) > 0
       THEN covar_samp(ln(1 + num_votes), average_rating)
            / (stddev_samp(ln(1 + num_votes)) * stddev_samp(average_rating)) END AS correlation,
  CAST(count(*) AS BIGINT) AS n_pairs
FROM fact_movie_ratings
"""

RATING_BY_POPULARITY_BAND_SQL = STAR_CTES + f"""
SELECT votes_bucket, {exact_mean()} AS avg_rating, CAST(COUNT(*) AS BIGINT) AS n_movies
FROM (
  SELECT average_rating,
    CASE WHEN num_votes < 1000 THEN '< 1k' WHEN num_votes < 10000 THEN '1k–10k'
         WHEN num_votes < 100000 THEN '10k–100k' ELSE '100k+' END AS votes_bucket
  FROM fact_movie_ratings
) t GROUP BY votes_bucket
"""

INGEST_RAW_DUMPS_SQL = """
SELECT 'title_basics' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM title_basics
UNION ALL SELECT 'title_ratings', CAST(count(*) AS BIGINT) FROM title_ratings
UNION ALL SELECT 'title_crew', CAST(count(*) AS BIGINT) FROM title_crew
UNION ALL SELECT 'name_basics', CAST(count(*) AS BIGINT) FROM name_basics
"""

REFRESH_WAREHOUSE_SQL = STAR_CTES + """
SELECT 'bronze' AS layer, 'title_basics' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM title_basics
UNION ALL SELECT 'bronze', 'title_ratings', CAST(count(*) AS BIGINT) FROM title_ratings
UNION ALL SELECT 'bronze', 'title_crew', CAST(count(*) AS BIGINT) FROM title_crew
UNION ALL SELECT 'bronze', 'name_basics', CAST(count(*) AS BIGINT) FROM name_basics
UNION ALL SELECT 'silver', 'movies', CAST(count(*) AS BIGINT) FROM movies
UNION ALL SELECT 'silver', 'ratings', CAST(count(*) AS BIGINT) FROM ratings
UNION ALL SELECT 'silver', 'movie_genre_bridge', CAST(count(*) AS BIGINT) FROM movie_genre_bridge
UNION ALL SELECT 'silver', 'movie_director_bridge', CAST(count(*) AS BIGINT) FROM movie_director_bridge
UNION ALL SELECT 'silver', 'names', CAST(count(*) AS BIGINT) FROM names
UNION ALL SELECT 'gold', 'dim_movie', CAST(count(*) AS BIGINT) FROM dim_movie
UNION ALL SELECT 'gold', 'dim_director', CAST(count(*) AS BIGINT) FROM dim_director
UNION ALL SELECT 'gold', 'bridge_movie_genre', CAST(count(*) AS BIGINT) FROM movie_genre_bridge
UNION ALL SELECT 'gold', 'bridge_movie_director', CAST(count(*) AS BIGINT) FROM movie_director_bridge
UNION ALL SELECT 'gold', 'fact_movie_ratings', CAST(count(*) AS BIGINT) FROM fact_movie_ratings
"""
