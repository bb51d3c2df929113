"""Reference SQL (DuckDB dialect) for the rating-feed jobs.

Timestamps are turned into zone-less UTC values and days into UTC dates, as
the Spark jobs report them.
"""

from __future__ import annotations

from reelhouse.plans.star_sql import STAR_CTES

FEED_CTES = """
WITH
upd AS (
  SELECT DISTINCT ON (update_id) update_id, tconst, averageRating, numVotes,
    make_timestamp(epoch_us(published_at)) AS published_at, make_timestamp(epoch_us(received_at)) AS received_at
  FROM rating_updates
),
valid AS (
  SELECT * FROM upd WHERE averageRating IS NOT NULL AND NOT isnan(averageRating)
    AND averageRating BETWEEN 0 AND 10 AND numVotes IS NOT NULL AND numVotes >= 0
),
latest AS (
  SELECT tconst, averageRating AS average_rating, numVotes AS num_votes, published_at, update_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY published_at DESC, update_id DESC) AS rn FROM valid) x
  WHERE rn = 1
)
"""

STREAM_RATING_STATE_SQL = FEED_CTES + "SELECT * FROM latest"

INGEST_RATING_UPDATES_SQL = FEED_CTES + """
SELECT u.*, (u.update_id IN (SELECT update_id FROM valid)) AS valid FROM upd u
"""

UPDATE_VOLUME_HOURLY_SQL = FEED_CTES + """
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS n_updates, CAST(count(DISTINCT tconst) AS BIGINT) AS n_titles,
  CAST(count(*) FILTER (WHERE update_id IN (SELECT update_id FROM valid)) AS BIGINT) AS n_valid
FROM upd WHERE received_at <= time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

LATE_UPDATE_REPORT_SQL = FEED_CTES + """
SELECT CAST(published_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_updates,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(published_at) > 3600000000) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE received_at > time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 3 HOUR) AS BIGINT)
    AS n_beyond_allowance,
  max((epoch_us(received_at) - epoch_us(published_at)) / 1000000.0) AS max_delay_seconds
FROM upd GROUP BY 1
"""

DAILY_VOTE_GAIN_CTE = """
, daily AS (
  SELECT tconst, day, numVotes AS day_votes FROM (
    SELECT *, CAST(published_at AS DATE) AS day, row_number() OVER (PARTITION BY tconst, CAST(published_at AS DATE)
      ORDER BY published_at DESC, update_id DESC) AS rn FROM valid) x WHERE rn = 1
),
gains AS (
  SELECT tconst, day, day_votes,
    CAST(day_votes AS BIGINT) - CAST(lag(day_votes) OVER (PARTITION BY tconst ORDER BY day) AS BIGINT) AS vote_gain
  FROM daily
)
"""

DAILY_VOTE_GAIN_SQL = FEED_CTES + DAILY_VOTE_GAIN_CTE + "SELECT * FROM gains"

TRENDING_TITLES_DAILY_SQL = FEED_CTES + DAILY_VOTE_GAIN_CTE + """
SELECT day, rank, tconst, vote_gain FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY vote_gain DESC, tconst) AS INTEGER) AS rank,
    tconst, vote_gain FROM gains WHERE vote_gain IS NOT NULL) x
WHERE rank <= 10
"""

RATING_SWING_ALERTS_SQL = FEED_CTES + """
SELECT update_id, tconst, published_at, previous_rating, average_rating, (t - pt) / 10.0 AS change FROM (
  SELECT update_id, tconst, published_at, averageRating AS average_rating,
    lag(averageRating) OVER w AS previous_rating, CAST(round(averageRating * 10) AS BIGINT) AS t,
    CAST(round(lag(averageRating) OVER w * 10) AS BIGINT) AS pt
  FROM valid WINDOW w AS (PARTITION BY tconst ORDER BY published_at, update_id)
) x WHERE pt IS NOT NULL AND abs(t - pt) >= 5
"""

APPROX_TITLES_UPDATED_PER_DAY_SQL = FEED_CTES + """
SELECT CAST(published_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_updates,
  CAST(count(DISTINCT tconst) AS BIGINT) AS n_titles_approx
FROM upd GROUP BY 1
"""

FREQUENT_UPDATED_TITLES_SQL = FEED_CTES + """
SELECT tconst, CAST(count(*) AS BIGINT) AS n_updates_approx, count(*) / max(n) AS share
FROM upd, (SELECT count(*) AS n FROM upd) t GROUP BY tconst HAVING count(*) >= 0.01 * max(n)
"""

UPSERT_LATEST_RATINGS_SQL = STAR_CTES.replace("WITH\n", "WITH\n" + FEED_CTES.split("WITH\n", 1)[1].rstrip() + ",\n", 1) + """
SELECT coalesce(r.tconst, l.tconst) AS tconst,
  CASE WHEN l.tconst IS NOT NULL THEN l.average_rating ELSE r.average_rating END AS average_rating,
  CASE WHEN l.tconst IS NOT NULL THEN l.num_votes ELSE r.num_votes END AS num_votes,
  l.published_at AS last_published_at,
  CASE WHEN l.tconst IS NOT NULL THEN 'feed' ELSE 'dump' END AS source
FROM ratings r FULL OUTER JOIN latest l ON r.tconst = l.tconst
"""

RATINGS_SNAPSHOT_DIFF_SQL = STAR_CTES.replace("WITH\n", "WITH\n" + FEED_CTES.split("WITH\n", 1)[1].rstrip() + ",\n", 1) + """
SELECT coalesce(r.tconst, l.tconst) AS tconst,
  CASE WHEN r.tconst IS NULL THEN 'feed_only' WHEN l.tconst IS NULL THEN 'dump_only'
       WHEN r.average_rating = l.average_rating AND r.num_votes = l.num_votes THEN 'unchanged' ELSE 'changed' END AS status,
  r.average_rating AS dump_rating, r.num_votes AS dump_votes, l.average_rating AS feed_rating, l.num_votes AS feed_votes
FROM ratings r FULL OUTER JOIN latest l ON r.tconst = l.tconst
"""
