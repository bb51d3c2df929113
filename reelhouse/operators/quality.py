"""Data-quality measures. They only report; nothing is removed or rewritten.

Each check is one conditional aggregate over its table, so several checks
share a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.aggregate import DEC, _floor_div, quantiles


def pct_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half up to ``digits``, exactly; NULL when whole is 0."""
    num = part.cast(DEC) * F.lit(2 * 100 * 10**digits).cast(DEC) + whole.cast(DEC)
    units = _floor_div(num, whole.cast(DEC) * F.lit(2).cast(DEC))
    return F.when(whole > 0, units.cast("double") / F.lit(10**digits))


def completeness(df: DataFrame, missing: dict[str, Column]) -> DataFrame:
    """Rows missing each column: ``(column_name, n_rows, n_missing, pct_missing)``.

    ``missing`` maps an output column name to the predicate that marks a row
    as missing it. One aggregate computes every column's count.
    """
    aggs = [F.count("*").alias("n_rows")] + [F.count_if(pred).alias(f"_m{i}") for i, pred in enumerate(missing.values())]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `_m{i}`" for i, name in enumerate(missing))
    long = one.select("n_rows", F.expr(f"stack({len(missing)}, {stack}) AS (column_name, n_missing)"))
    return long.select(
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_missing").cast("long"),
        pct_half_up(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Number of key values found on more than one row (keys, not surplus rows)."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).cast("long").alias("n_duplicate_keys"))


def range_violations(df: DataFrame, parsed: Column, unreadable: Column, out_of_range: Column) -> DataFrame:
    """``(n_rows, n_violations, n_unreadable)``: one row.

    ``out_of_range`` is evaluated only where the value parsed; missing values
    count in neither measure.
    """
    return df.agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_if(parsed.isNotNull() & out_of_range).cast("long").alias("n_violations"),
        F.count_if(unreadable).cast("long").alias("n_unreadable"),
    )


def accepted_values(df: DataFrame, col: str, allowed: DataFrame, allowed_col: str, key: str) -> DataFrame:
    """Values of ``col`` not in the closed list, with the distinct ``key`` count carrying each."""
    accepted = allowed.select(F.col(allowed_col).alias(col)).distinct()
    unknown = df.join(accepted, col, "left_anti")
    return unknown.groupBy(col).agg(F.countDistinct(key).cast("long").alias("n_movies"))


def conflicting_duplicates(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys whose repeated rows differ: ``(table_name, key_value, n_rows, n_versions)``.

    Two aggregations: whole rows collapse to distinct versions with their
    copy counts (NULL equals NULL in grouping), then versions group by key.
    """
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count("*").cast("long").alias("n_versions")
    )
    return per_key.where(F.col("n_versions") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "n_rows", "n_versions"
    )


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5, relative_error: float = 0.01) -> DataFrame:
    """Quartiles, fences ``q1 - k*IQR`` and ``q3 + k*IQR``, and the count strictly outside them.

    One row: ``(n_values, q1, q3, lower_fence, upper_fence, n_outliers)``;
    nothing is removed. ``relative_error=0`` uses exact quartiles. Values
    are reduced to distinct values with counts before the one-row fence
    result (one row by construction) is broadcast to them.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    quart = quantiles(values, "v", [0.25, 0.75], ["q1", "q3"], relative_error)
    fences = quart.select(
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
    ).withColumns(
        {
            "lower_fence": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
            "upper_fence": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
            "_k": F.lit(1),
        }
    )
    counts = values.groupBy("v").agg(F.count("*").alias("_c")).withColumn("_k", F.lit(1))
    outside = (F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence"))
    # The fences travel with the values, so the returned ones are those that were applied.
    return counts.join(F.broadcast(fences), "_k").agg(
        F.coalesce(F.max("n_values"), F.lit(0)).cast("long").alias("n_values"),
        *[F.max(c).alias(c) for c in ("q1", "q3", "lower_fence", "upper_fence")],
        F.coalesce(F.sum(F.when(outside, F.col("_c"))), F.lit(0)).cast("long").alias("n_outliers"),
    )
