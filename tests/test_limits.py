"""Cases that a limit on digits, rounds or sizes would get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.parse import parse_int32
from reelhouse.operators.graph import connected_components
from reelhouse.operators.quality import iqr_outliers
from reelhouse.plans import refresh
from reelhouse.sources import Warehouse


def test_zero_padded_number_is_read(spark):
    df = spark.createDataFrame([("0" * 25 + "1999",), ("3000000000",), ("",), ("9" * 30,)], "x string")
    assert [r[0] for r in df.select(parse_int32("x")).collect()] == [1999, None, None, None]


def test_long_chain_is_one_component(spark):
    members = spark.range(1000).select(
        F.explode(F.array("id", F.col("id") + 1)).alias("person"), F.col("id").alias("film")
    )
    out = connected_components(members, "person", "film")
    assert [tuple(r) for r in out.select("component", "component_size").distinct().collect()] == [(0, 1001)]


@pytest.mark.parametrize("error", [0.0, 0.01])
def test_outlier_count_follows_from_returned_quartiles(spark, error):
    values = [float(i % 17) for i in range(300)] + [500.0, -500.0]
    row = iqr_outliers(spark.createDataFrame([(v,) for v in values], "v double"), "v", relative_error=error).first()
    assert row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
    assert row["n_outliers"] == sum(v < row["lower_fence"] or v > row["upper_fence"] for v in values)


def test_stopped_second_refresh_does_not_keep_old_tables(spark, sf_dir, tmp_path):
    store = Warehouse(spark, str(tmp_path / "w"), "again_")
    refresh.refresh_warehouse(spark, sf_dir, store)
    for layer in refresh.LAYERS:
        store.begin(layer)
    refresh.land_bronze(spark, sf_dir, store)
    assert refresh.first_unfinished_layer(store) == "silver"


def test_sources_do_not_share_tables(spark, sf_dir):
    first = jobs.clean_ratings(spark, sf_dir)
    n = first.count()
    jobs.clean_ratings(spark, sf_dir.replace("sf0.01", "sf0.001"))
    assert first.count() == n
