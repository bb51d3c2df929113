"""Physical-plan properties: pushdown, pruning, no Python in the hot path, partition independence."""

from __future__ import annotations

import tempfile

from reelhouse import jobs
from reelhouse.plans import questions as q
from reelhouse.plans import refresh
from reelhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vote_floor_reaches_stored_fact_scan(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", namespace="plans_")
    refresh.refresh_warehouse(spark, data_dir("sf0.001"), store)
    plan = _plan(q.rating_by_genre(refresh.stored_gold(store)))
    assert "GreaterThanOrEqual(num_votes,1000)" in plan


def test_film_filter_and_pruning_at_raw_scan(spark):
    plan = _plan(jobs.rating_by_genre(spark, data_dir("sf0.01")))
    assert "EqualTo(titleType,movie)" in plan
    assert "originalTitle" not in plan and "endYear" not in plan and "isAdult" not in plan


def test_questions_run_without_python(spark):
    sf = data_dir("sf0.01")
    for job in (jobs.rating_by_genre, jobs.director_stats, jobs.rating_by_decade, jobs.raw_quality_audit,
                jobs.rating_swing_alerts, jobs.genre_cooccurrence, jobs.top_movies_per_genre):
        plan = _plan(job(spark, sf))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_results_do_not_depend_on_partitioning(spark):
    sf = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                [tuple(r) for r in jobs.director_stats(spark, sf).orderBy("nconst").collect()],
                [tuple(r) for r in jobs.quarantine_rejected_titles(spark, sf).orderBy("tconst", "reason").collect()],
                [tuple(r) for r in jobs.vote_outliers_iqr(spark, sf).collect()],
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
