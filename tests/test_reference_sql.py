"""Each job equals its reference SQL run in DuckDB over the same raw tables (sf0.01)."""

from __future__ import annotations

import pytest

from reelhouse import jobs
from reelhouse.plans import audit_sql as a
from reelhouse.plans import explore_sql as e
from reelhouse.plans import feed_sql as f
from reelhouse.plans import star_sql as s
from tests.conftest import assert_same_rows

CASES = [
    (jobs.clean_movies, s.CLEAN_MOVIES_SQL, False),
    (jobs.clean_ratings, s.CLEAN_RATINGS_SQL, False),
    (jobs.build_genre_bridge, s.BUILD_GENRE_BRIDGE_SQL, False),
    (jobs.build_director_bridge, s.BUILD_DIRECTOR_BRIDGE_SQL, False),
    (jobs.clean_names, s.CLEAN_NAMES_SQL, False),
    (jobs.build_dim_movie, s.BUILD_DIM_MOVIE_SQL, False),
    (jobs.build_dim_director, s.BUILD_DIM_DIRECTOR_SQL, False),
    (jobs.publish_gold_bridges, s.PUBLISH_GOLD_BRIDGES_SQL, False),
    (jobs.build_fact_movie_ratings, s.BUILD_FACT_MOVIE_RATINGS_SQL, False),
    (jobs.table_preview, s.TABLE_PREVIEW_SQL, True),
    (jobs.ingest_raw_dumps, s.INGEST_RAW_DUMPS_SQL, False),
    (jobs.refresh_warehouse, s.REFRESH_WAREHOUSE_SQL, False),
    (jobs.rating_by_genre, s.RATING_BY_GENRE_SQL, True),
    (jobs.rating_by_genre_sql, s.RATING_BY_GENRE_SQL, True),
    (jobs.runtime_rating_correlation, s.RUNTIME_RATING_CORRELATION_SQL, False),
    (jobs.rating_by_runtime_band, s.RATING_BY_RUNTIME_BAND_SQL, True),
    (jobs.director_stats, s.DIRECTOR_STATS_SQL, False),
    (jobs.director_cohorts, s.DIRECTOR_COHORTS_SQL, False),
    (jobs.top_directors, s.TOP_DIRECTORS_SQL, True),
    (jobs.rating_by_decade, s.RATING_BY_DECADE_SQL, True),
    (jobs.popularity_correlation, s.POPULARITY_CORRELATION_SQL, False),
    (jobs.rating_by_popularity_band, s.RATING_BY_POPULARITY_BAND_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)


AUDIT_CASES = [
    (jobs.missing_value_rates, a.MISSING_VALUE_RATES_SQL),
    (jobs.crew_rating_completeness, a.CREW_RATING_COMPLETENESS_SQL),
    (jobs.duplicate_key_counts, a.DUPLICATE_KEY_COUNTS_SQL),
    (jobs.year_range_violations, a.YEAR_RANGE_VIOLATIONS_SQL),
    (jobs.runtime_range_violations, a.RUNTIME_RANGE_VIOLATIONS_SQL),
    (jobs.rating_range_violations, a.RATING_RANGE_VIOLATIONS_SQL),
    (jobs.vote_outliers_iqr, a.VOTE_OUTLIERS_IQR_SQL),
    (jobs.unknown_genres, a.UNKNOWN_GENRES_SQL),
    (jobs.gold_invariant_checks, a.GOLD_INVARIANT_CHECKS_SQL),
    (jobs.quarantine_rejected_titles, a.QUARANTINE_REJECTED_TITLES_SQL),
    (jobs.quarantine_rejected_ratings, a.QUARANTINE_REJECTED_RATINGS_SQL),
    (jobs.referential_integrity_report, a.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (jobs.conflicting_duplicate_keys, a.CONFLICTING_DUPLICATE_KEYS_SQL),
    (jobs.title_type_profile, a.TITLE_TYPE_PROFILE_SQL),
    (jobs.known_for_bridge, a.KNOWN_FOR_BRIDGE_SQL),
    (jobs.profession_counts, a.PROFESSION_COUNTS_SQL),
    (jobs.raw_quality_audit, a.RAW_QUALITY_AUDIT_SQL),
    (jobs.possible_duplicate_films, a.POSSIBLE_DUPLICATE_FILMS_SQL),
    (jobs.namesake_directors, a.NAMESAKE_DIRECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", AUDIT_CASES, ids=[c[0].__name__ for c in AUDIT_CASES])
def test_audit_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


ANALYSIS_CASES = [
    (jobs.rating_by_genre_decade, e.RATING_BY_GENRE_DECADE_SQL),
    (jobs.genre_cooccurrence, e.GENRE_COOCCURRENCE_SQL),
    (jobs.top_movies_per_genre, e.TOP_MOVIES_PER_GENRE_SQL),
    (jobs.director_genre_profile, e.DIRECTOR_GENRE_PROFILE_SQL),
    (jobs.director_career_span, e.DIRECTOR_CAREER_SPAN_SQL),
    (jobs.rating_percentile_in_decade, e.RATING_PERCENTILE_IN_DECADE_SQL),
    (jobs.genre_share_by_decade, e.GENRE_SHARE_BY_DECADE_SQL),
    (jobs.runtime_by_decade, e.RUNTIME_BY_DECADE_SQL),
    (jobs.director_writer_overlap, e.DIRECTOR_WRITER_OVERLAP_SQL),
    (jobs.writer_stats, e.WRITER_STATS_SQL),
    (jobs.runtime_correlation_by_genre, e.RUNTIME_CORRELATION_BY_GENRE_SQL),
    (jobs.rating_histogram, e.RATING_HISTOGRAM_SQL),
    (jobs.vote_concentration, e.VOTE_CONCENTRATION_SQL),
    (jobs.genre_vote_share, e.GENRE_VOTE_SHARE_SQL),
    (jobs.decade_vote_quartiles, e.DECADE_VOTE_QUARTILES_SQL),
    (jobs.stream_rating_state, f.STREAM_RATING_STATE_SQL),
    (jobs.ingest_rating_updates, f.INGEST_RATING_UPDATES_SQL),
    (jobs.update_volume_hourly, f.UPDATE_VOLUME_HOURLY_SQL),
    (jobs.late_update_report, f.LATE_UPDATE_REPORT_SQL),
    (jobs.daily_vote_gain, f.DAILY_VOTE_GAIN_SQL),
    (jobs.trending_titles_daily, f.TRENDING_TITLES_DAILY_SQL),
    (jobs.rating_swing_alerts, f.RATING_SWING_ALERTS_SQL),
    (jobs.frequent_updated_titles, f.FREQUENT_UPDATED_TITLES_SQL),
    (jobs.upsert_latest_ratings, f.UPSERT_LATEST_RATINGS_SQL),
    (jobs.ratings_snapshot_diff, f.RATINGS_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", ANALYSIS_CASES, ids=[c[0].__name__ for c in ANALYSIS_CASES])
def test_analysis_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


ODD_CASES = [
    (jobs.clean_movies, s.CLEAN_MOVIES_SQL),
    (jobs.clean_ratings, s.CLEAN_RATINGS_SQL),
    (jobs.build_genre_bridge, s.BUILD_GENRE_BRIDGE_SQL),
    (jobs.build_director_bridge, s.BUILD_DIRECTOR_BRIDGE_SQL),
    (jobs.clean_names, s.CLEAN_NAMES_SQL),
    (jobs.director_stats, s.DIRECTOR_STATS_SQL),
    (jobs.quarantine_rejected_titles, a.QUARANTINE_REJECTED_TITLES_SQL),
    (jobs.quarantine_rejected_ratings, a.QUARANTINE_REJECTED_RATINGS_SQL),
    (jobs.conflicting_duplicate_keys, a.CONFLICTING_DUPLICATE_KEYS_SQL),
    (jobs.raw_quality_audit, a.RAW_QUALITY_AUDIT_SQL),
    (jobs.rating_swing_alerts, f.RATING_SWING_ALERTS_SQL),
    (jobs.stream_rating_state, f.STREAM_RATING_STATE_SQL),
]


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb

    from tests.conftest import TABLES, data_dir

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('odd')}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_dirty_rows_match_reference_sql(spark, odd_duck, job, sql):
    from tests.conftest import data_dir

    assert_same_rows(job(spark, data_dir("odd")), odd_duck, sql)
