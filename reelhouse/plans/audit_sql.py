"""Reference SQL (DuckDB dialect) for the audits and catalogue checks.

Each constant is a full statement over the raw tables registered as views
under their own names; the test suite compares it with the Spark job.
"""

from __future__ import annotations

from reelhouse.plans.star_sql import SENTINEL, STAR_CTES, _decimal, _int32, _missing, exact_mean

RAW_FILMS = "(SELECT * FROM title_basics WHERE titleType = 'movie')"


def _pct(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} > 0 THEN CAST((CAST({part} AS HUGEINT) * 20000 + {whole}) // (2 * {whole}) AS DOUBLE) "
            f"/ 100 END")


MISSING_VALUE_RATES_SQL = f"""
SELECT column_name, n_rows, n_missing, {_pct('n_missing', 'n_rows')} AS pct_missing FROM (
  SELECT 'startYear' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE {_missing('startYear')}) AS BIGINT) AS n_missing FROM {RAW_FILMS} f
  UNION ALL
  SELECT 'runtimeMinutes', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE {_missing('runtimeMinutes')}) AS BIGINT)
  FROM {RAW_FILMS} f
  UNION ALL
  SELECT 'genres', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE {_missing('genres')}) AS BIGINT) FROM {RAW_FILMS} f
) t
"""

CREW_RATING_COMPLETENESS_SQL = f"""
SELECT table_name, column_name, n_rows, n_missing, {_pct('n_missing', 'n_rows')} AS pct_missing FROM (
  SELECT 'title_crew' AS table_name, 'directors' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE {_missing('directors')}) AS BIGINT) AS n_missing FROM title_crew
  UNION ALL
  SELECT 'title_ratings', 'averageRating', CAST(count(*) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_missing('averageRating')}) AS BIGINT) FROM title_ratings
) t
"""

DUPLICATE_KEY_COUNTS_SQL = f"""
SELECT 'raw_films' AS subject, CAST(count(*) AS BIGINT) AS n_duplicate_keys
FROM (SELECT tconst FROM {RAW_FILMS} f GROUP BY tconst HAVING count(*) > 1) a
UNION ALL
SELECT 'raw_ratings', CAST(count(*) AS BIGINT) FROM (SELECT tconst FROM title_ratings GROUP BY tconst HAVING count(*) > 1) b
"""


def _violations(table: str, raw: str, parsed: str, bad: str, sentinel: bool) -> str:
    present = f"{raw} IS NOT NULL" + (f" AND {raw} <> {SENTINEL}" if sentinel else "")
    return f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE p IS NOT NULL AND ({bad})) AS BIGINT) AS n_violations,
  CAST(count(*) FILTER (WHERE {present} AND p IS NULL) AS BIGINT) AS n_unreadable
FROM (SELECT *, CASE WHEN {_missing(raw) if sentinel else 'false'} THEN NULL ELSE {parsed} END AS p FROM {table}) t
"""


YEAR_RANGE_VIOLATIONS_SQL = _violations(RAW_FILMS, "startYear", _int32("startYear"), "p NOT BETWEEN 1874 AND 2027", True)
RUNTIME_RANGE_VIOLATIONS_SQL = _violations(RAW_FILMS, "runtimeMinutes", _int32("runtimeMinutes"),
                                           "p NOT BETWEEN 1 AND 800", True)
RATING_RANGE_VIOLATIONS_SQL = _violations("title_ratings", "averageRating", _decimal("averageRating"),
                                          "isnan(p) OR p < 0 OR p > 10", False)

VOTE_OUTLIERS_IQR_SQL = f"""
WITH v AS (SELECT {_int32('numVotes')} AS v FROM title_ratings),
q AS (
  SELECT CAST(count(v) AS BIGINT) AS n_values,
    CAST(quantile_disc(v, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(v, 0.75) AS DOUBLE) AS q3
  FROM v WHERE v IS NOT NULL
)
SELECT n_values, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  CAST((SELECT count(*) FROM v WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q
"""

UNKNOWN_GENRES_SQL = STAR_CTES + """
SELECT genre, CAST(count(DISTINCT tconst) AS BIGINT) AS n_movies FROM movie_genre_bridge
WHERE genre NOT IN (SELECT genre FROM genre_catalog) GROUP BY genre
"""

GOLD_INVARIANT_CHECKS_SQL = STAR_CTES + """
SELECT 'year_out_of_range' AS check_name, CAST(count(*) AS BIGINT) AS n_violations FROM dim_movie
WHERE start_year IS NOT NULL AND start_year NOT BETWEEN 1874 AND 2027
UNION ALL
SELECT 'rating_out_of_range', CAST(count(*) AS BIGINT) FROM fact_movie_ratings WHERE average_rating < 0 OR average_rating > 10
UNION ALL
SELECT 'duplicate_movie_keys', CAST(count(*) AS BIGINT) FROM (SELECT tconst FROM dim_movie GROUP BY tconst HAVING count(*) > 1) d
"""

QUARANTINE_REJECTED_TITLES_SQL = STAR_CTES + """
SELECT tconst, startYear, runtimeMinutes, reason FROM (
  SELECT r.tconst, r.startYear, r.runtimeMinutes,
    CASE WHEN r.rn > 1 THEN 'duplicate'
         WHEN r.year IS NOT NULL AND r.year NOT BETWEEN 1874 AND 2027 THEN 'year_out_of_range'
         WHEN r.runtime IS NOT NULL AND r.runtime NOT BETWEEN 1 AND 800 THEN 'runtime_out_of_range' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY primaryTitle DESC NULLS LAST, year DESC NULLS LAST,
        runtime DESC NULLS LAST, genres DESC NULLS LAST, startYear DESC NULLS LAST, runtimeMinutes DESC NULLS LAST) AS rn
        FROM raw_films) r
) x WHERE reason IS NOT NULL
"""

QUARANTINE_REJECTED_RATINGS_SQL = STAR_CTES + """
SELECT tconst, averageRating, numVotes, reason FROM (
  SELECT tconst, averageRating, numVotes,
    CASE WHEN rn > 1 THEN 'duplicate'
         WHEN rating IS NULL OR votes IS NULL THEN 'unreadable'
         WHEN isnan(rating) OR rating < 0 OR rating > 10 THEN 'rating_out_of_range'
         WHEN votes < 0 THEN 'negative_votes' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST,
        averageRating DESC NULLS LAST, numVotes DESC NULLS LAST) AS rn FROM raw_ratings) r
) x WHERE reason IS NOT NULL
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = STAR_CTES + f"""
, titles AS (SELECT DISTINCT tconst FROM title_basics),
known AS (
  SELECT DISTINCT nconst, tconst FROM (
    SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics
    WHERE NOT {_missing('knownForTitles')}) k WHERE tconst <> ''
)
SELECT 'ratings_without_title' AS check_name,
  CAST((SELECT count(*) FROM ratings WHERE tconst NOT IN (SELECT tconst FROM titles)) AS BIGINT) AS n_orphans
UNION ALL SELECT 'crew_without_title',
  CAST((SELECT count(DISTINCT tconst) FROM title_crew WHERE tconst NOT IN (SELECT tconst FROM titles)) AS BIGINT)
UNION ALL SELECT 'directors_without_name', CAST((SELECT count(*) FROM dim_director WHERE primary_name IS NULL) AS BIGINT)
UNION ALL SELECT 'known_for_without_title',
  CAST((SELECT count(*) FROM known WHERE tconst NOT IN (SELECT tconst FROM titles)) AS BIGINT)
UNION ALL SELECT 'films_without_rating',
  CAST((SELECT count(*) FROM dim_movie WHERE tconst NOT IN (SELECT tconst FROM fact_movie_ratings)) AS BIGINT)
UNION ALL SELECT 'films_without_crew',
  CAST((SELECT count(*) FROM dim_movie WHERE tconst NOT IN (SELECT tconst FROM title_crew)) AS BIGINT)
"""


def _conflicts(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) v GROUP BY {key} HAVING count(*) >= 2
"""


CONFLICTING_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    _conflicts(t, k) for t, k in (("title_basics", "tconst"), ("title_ratings", "tconst"),
                                  ("title_crew", "tconst"), ("name_basics", "nconst"))
)

TITLE_TYPE_PROFILE_SQL = STAR_CTES + f"""
SELECT p.titleType, CAST(sum(p.c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_titles,
  CAST(count(r.average_rating) AS BIGINT) AS n_rated,
  CASE WHEN count(r.average_rating) > 0 THEN {exact_mean('r.average_rating')} END AS avg_rating
FROM (SELECT titleType, tconst, count(*) AS c FROM title_basics GROUP BY titleType, tconst) p
LEFT JOIN ratings r USING (tconst)
GROUP BY p.titleType
"""

KNOWN_FOR_BRIDGE_SQL = STAR_CTES + f"""
SELECT k.nconst, k.tconst, (m.tconst IS NOT NULL) AS is_film FROM (
  SELECT DISTINCT nconst, tconst FROM (
    SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics
    WHERE NOT {_missing('knownForTitles')}) x WHERE tconst <> ''
) k LEFT JOIN movies m USING (tconst)
"""

PROFESSION_COUNTS_SQL = f"""
SELECT profession, CAST(count(DISTINCT nconst) AS BIGINT) AS n_people FROM (
  SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession FROM name_basics
  WHERE NOT {_missing('primaryProfession')}) x
WHERE profession <> '' GROUP BY profession
"""

RAW_QUALITY_AUDIT_SQL = f"""
SELECT 'missing_pct' AS "check", column_name AS subject, pct_missing AS value FROM ({MISSING_VALUE_RATES_SQL}) a
UNION ALL SELECT 'duplicate_keys', subject, CAST(n_duplicate_keys AS DOUBLE) FROM ({DUPLICATE_KEY_COUNTS_SQL}) b
UNION ALL SELECT 'out_of_range', 'startYear', CAST(n_violations AS DOUBLE) FROM ({YEAR_RANGE_VIOLATIONS_SQL}) c
UNION ALL SELECT 'unreadable', 'startYear', CAST(n_unreadable AS DOUBLE) FROM ({YEAR_RANGE_VIOLATIONS_SQL}) d
UNION ALL SELECT 'out_of_range', 'runtimeMinutes', CAST(n_violations AS DOUBLE) FROM ({RUNTIME_RANGE_VIOLATIONS_SQL}) e
UNION ALL SELECT 'unreadable', 'runtimeMinutes', CAST(n_unreadable AS DOUBLE) FROM ({RUNTIME_RANGE_VIOLATIONS_SQL}) f
UNION ALL SELECT 'out_of_range', 'averageRating', CAST(n_violations AS DOUBLE) FROM ({RATING_RANGE_VIOLATIONS_SQL}) g
UNION ALL SELECT 'unreadable', 'averageRating', CAST(n_unreadable AS DOUBLE) FROM ({RATING_RANGE_VIOLATIONS_SQL}) h
UNION ALL SELECT 'q1', 'numVotes', q1 FROM ({VOTE_OUTLIERS_IQR_SQL}) i
UNION ALL SELECT 'q3', 'numVotes', q3 FROM ({VOTE_OUTLIERS_IQR_SQL}) j
UNION ALL SELECT 'lower_fence', 'numVotes', lower_fence FROM ({VOTE_OUTLIERS_IQR_SQL}) k
UNION ALL SELECT 'upper_fence', 'numVotes', upper_fence FROM ({VOTE_OUTLIERS_IQR_SQL}) l
UNION ALL SELECT 'outliers', 'numVotes', CAST(n_outliers AS DOUBLE) FROM ({VOTE_OUTLIERS_IQR_SQL}) m
"""


# Unicode white space (the White_Space property), as a regular-expression class.
WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _key(col: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({col})), '{WHITE_SPACE}', ' ', 'g'))"


POSSIBLE_DUPLICATE_FILMS_SQL = STAR_CTES + f"""
SELECT title_key, start_year, CAST(count(DISTINCT tconst) AS BIGINT) AS n_movies, list_sort(list(DISTINCT tconst)) AS tconsts
FROM (SELECT tconst, start_year, {_key('primary_title')} AS title_key FROM dim_movie
      WHERE start_year IS NOT NULL AND primary_title IS NOT NULL) t
GROUP BY title_key, start_year HAVING count(DISTINCT tconst) >= 2
"""

NAMESAKE_DIRECTORS_SQL = STAR_CTES + f"""
SELECT name_key, CAST(count(DISTINCT nconst) AS BIGINT) AS n_directors, list_sort(list(DISTINCT nconst)) AS nconsts
FROM (SELECT nconst, {_key('primary_name')} AS name_key FROM dim_director
      WHERE primary_name IS NOT NULL AND primary_name <> {SENTINEL}) t
GROUP BY name_key HAVING count(DISTINCT nconst) >= 2
"""
