"""Unit tests of the generic operators on small made-up rows, including awkward ones."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelhouse.functions.parse import parse_decimal, parse_int32, split_list
from reelhouse.functions.scalar import bucketize, floor_to, normalize_key
from reelhouse.operators.aggregate import (
    exact_quantiles,
    group_dispersion,
    group_mean,
    ordered_counts,
    pearson,
    top_k,
    top_k_per_group,
)
from reelhouse.operators.clean import explode_bridge, greatest_per_key
from reelhouse.operators.quality import completeness, duplicate_keys
from reelhouse.operators.sequence import with_previous
from reelhouse.plans.questions import director_cohorts
from reelhouse.sources.raw import read_delimited
from reelhouse.sources.warehouse import Warehouse

EDGES = (60, 90, 120, 150)
LABELS = ("< 60 min", "60–89 min", "90–119 min", "120–149 min", "150+ min")


def test_bucketize_left_closed_and_nulls(spark):
    df = spark.createDataFrame([(v,) for v in (59, 60, 89, 90, 119, 120, 149, 150, None)], "r int")
    keep = [r.b for r in df.select(bucketize("r", EDGES, LABELS).alias("b")).collect()]
    assert keep == [LABELS[i] for i in (0, 1, 1, 2, 2, 3, 3, 4)] + [None]
    last = [r.b for r in df.select(bucketize("r", EDGES, LABELS, nulls="last").alias("b")).collect()]
    assert last[-1] == LABELS[-1]


def test_pearson_complete_pairs_and_zero_mode(spark):
    df = spark.createDataFrame([(100, 5.0), (110, 6.0), (120, 7.0), (None, 9.0)], "x int, y double")
    assert round(pearson(df, "x", "y").first().correlation, 3) == 1.0
    assert round(pearson(df, "x", "y", nulls="zero").first().correlation, 3) == -0.799


def test_pearson_degenerate_inputs_give_null(spark):
    const = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "x int, y double")
    one = spark.createDataFrame([(1, 1.0)], "x int, y double")
    empty = spark.createDataFrame([], "x int, y double")
    for df in (const, one, empty):
        assert pearson(df, "x", "y").first().correlation is None


def test_exact_quartiles_of_text_digits(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 9)], "s string").select(parse_int32("s").alias("v"))
    row = exact_quantiles(df, "v", [0.25, 0.75], ["q1", "q3"], ranges=4).first()
    assert (row.q1, row.q3, row.n_values) == (2, 6, 8)


def test_ordered_counts_with_a_hot_value(spark):
    rows = [(7,)] * 500 + [(i,) for i in range(100)] + [(None,)]
    oc = {r.v: (r.cnt, r.before, r.total) for r in ordered_counts(spark.createDataFrame(rows, "v int"), "v", ranges=8).collect()}
    assert oc[7] == (501, 7, 600)
    assert oc[8] == (1, 508, 600)
    assert oc[0] == (1, 0, 600)


def test_read_delimited_quote_modes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "t.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a\tb\tc\n1\t\"Open quote\t10\n")
    plain = read_delimited(spark, path).collect()[0]
    assert tuple(plain) == ("1", '"Open quote', "10")
    quoted = read_delimited(spark, path, quote='"').collect()[0]
    assert quoted.c is None


def test_parse_int32_rules(spark):
    df = spark.createDataFrame([("abc",), ("90.5",), ("3000000000",), (" 90 ",), ("+7",), ("-12",), ("1e3",)], "s string")
    assert [r.v for r in df.select(parse_int32("s").alias("v")).collect()] == [None, None, None, 90, 7, -12, None]


def test_parse_decimal_rules(spark):
    df = spark.createDataFrame([("7.5",), ("7,5",), ("n/a",), ("NaN",), (" 6 ",), ("-0.5",)], "s string")
    got = [r.v for r in df.select(parse_decimal("s").alias("v")).collect()]
    assert got[0] == 7.5 and got[1] is None and got[2] is None and got[3] != got[3] and got[4] == 6.0 and got[5] == -0.5


def test_greatest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("a", None), ("a", 90), ("b", 90), ("b", 900)], "k string, r int")
    got = {r.k: r.r for r in greatest_per_key(df, ["k"], ["r"]).collect()}
    assert got == {"a": 90, "b": 900}


def test_exact_mean_and_stddev(spark):
    df = spark.createDataFrame([("g", v) for v in (6.2, 6.2, 6.2, 6.3)], "g string, x double")
    assert group_mean(df, ["g"], "x").first().avg_rating == 6.23
    row = group_dispersion(df, ["g"], "x").first()
    assert (row.avg_rating, row.stddev_rating) == (6.23, 0.05)


def test_empty_cohort_still_reported(spark):
    stats = spark.createDataFrame([("nm1", 1, 6.0, None)], "nconst string, n_movies bigint, avg_rating double, stddev_rating double")
    got = {r.cohort: (r.mean_of_means, r.mean_stddev, r.n_directors) for r in director_cohorts(stats).collect()}
    assert got == {"prolific": (None, None, 0), "occasional": (6.0, None, 1)}


def test_floor_to_decade(spark):
    df = spark.createDataFrame([(1999,), (2000,), (None,)], "y int").select(floor_to("y").alias("d"))
    assert [r.d for r in df.collect()] == [1990, 2000, None]
    assert df.schema["d"].dataType.simpleString() == "int"


def test_overwrite_leftover_table_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/silver/t")
    with open(f"{root}/silver/t/part-stale.parquet", "w") as fh:
        fh.write("left by an earlier session")
    store = Warehouse(spark, root, namespace="leftover_")
    out = store.write(spark.range(3), "silver", "t")
    assert out.count() == 3 and store.is_complete("silver", "t")


def test_top_k_ties_keep_smaller_key(spark):
    df = spark.createDataFrame([("b", 7.0), ("a", 7.0), ("c", 6.0)], "k string, v double")
    got = [(r.rank, r.k) for r in top_k(df, [F.desc("v"), F.asc("k")], 1).collect()]
    assert got == [(1, "a")]
    per = top_k_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.desc("v"), F.asc("k")], 2).collect()
    assert sorted((r.rank, r.k) for r in per) == [(1, "a"), (2, "b")]


def test_split_list_keeps_empty_items(spark):
    df = spark.createDataFrame([("t1", "a, b,,a,")], "k string, l string")
    got = sorted(r.item for r in explode_bridge(df, "k", "l", "item").collect())
    assert got == ["", " b", "a"]
    assert df.select(F.size(split_list("l")).alias("n")).first().n == 5


def test_completeness_empty_table(spark):
    df = spark.createDataFrame([], "c string")
    row = completeness(df, {"c": F.col("c").isNull()}).first()
    assert (row.n_rows, row.n_missing, row.pct_missing) == (0, 0, None)


def test_duplicate_keys_counts_keys(spark):
    df = spark.createDataFrame([("k",), ("k",), ("k",), ("j",)], "t string")
    assert duplicate_keys(df, ["t"]).first().n_duplicate_keys == 1


def test_normalize_key(spark):
    # Made-up titles: one with a decomposed accent, case and extra spaces.
    df = spark.createDataFrame([("  Cafe\u0301   Noir ",), ("CAF\u00c9\u00a0NOIR",)], "t string")
    keys = {r.k for r in df.select(normalize_key("t").alias("k")).collect()}
    assert keys == {"caf\u00e9 noir"}


def test_with_previous_across_segments(spark):
    rows = [("hot", i, i * 10) for i in range(40)] + [("cold", 1, 5), ("cold", 2, 6)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = with_previous(df, "k", ["t"], ["v"], (F.col("t") / 7).cast("int"))
    got = {(r.k, r.t): r.prev_v for r in out.collect()}
    assert got[("hot", 0)] is None and got[("cold", 1)] is None
    assert all(got[("hot", i)] == (i - 1) * 10 for i in range(1, 40))
    assert got[("cold", 2)] == 5


def test_iqr_outliers_fence_is_not_outlier(spark):
    from reelhouse.operators.quality import iqr_outliers

    # q1 = 2, q3 = 4, fences -1 and 7: the value 7 sits on the fence, 8 is outside.
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 7, 2, 3, 4, 8)], "v int")
    row = iqr_outliers(df, "v", 1.5, relative_error=0.0).first()
    assert (row.q1, row.q3, row.lower_fence, row.upper_fence, row.n_outliers) == (2.0, 4.0, -1.0, 7.0, 1)


def test_ingest_from_delimited_manifest(spark):
    from reelhouse.plans.refresh import land_bronze

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up dump: a stray quote, an exact copy and a missing-value sentinel.
    with open(os.path.join(folder, "names.tsv"), "w", encoding="utf-8") as fh:
        fh.write('nconst\tprimaryName\nnm1\tAsh "Vale\nnm1\tAsh "Vale\nnm2\t\\N\n')
    store = Warehouse(spark, os.path.join(folder, "wh"), namespace="manifest_")
    land_bronze(spark, folder, store, manifest={"name_basics": "names.tsv"})
    rows = sorted(tuple(r)[:3] for r in store.read("bronze", "name_basics").collect())
    assert rows == [("nm1", 'Ash "Vale', "names.tsv"), ("nm1", 'Ash "Vale', "names.tsv"), ("nm2", "\\N", "names.tsv")]
