"""Previous-row values within a key, safe for a key holding a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task, so a key with a third of the data becomes one straggler task.
Here each key is first cut into segments (for a time series, days) that
follow the key's order. The lag runs per (key, segment); the first row of a
segment takes its predecessor from the last row of the key's previous
segment, found in a small table with one row per (key, segment).

That table is small only if segments hold many rows. ``in_pieces`` therefore
cuts busy keys alone and leaves every other key whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_pieces(df: DataFrame, key: str, segment: Column, busy: int = 100_000) -> DataFrame:
    """``df`` with a column ``piece``: the ``segment`` for keys of more than ``busy`` rows, else 0.

    Rows are dealt by key and piece, so whatever is grouped or ordered within
    both afterwards needs no further shuffle. ``segment`` is a whole number
    other than 0.
    """
    large = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > busy).select(key, F.lit(True).alias("_busy"))
    cut = df.join(F.broadcast(large), key, "left")
    return cut.withColumn("piece", F.coalesce(F.when(F.col("_busy"), segment), F.lit(0))).drop("_busy").repartition(key, "piece")


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], segment: Column
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the key's previous row.

    ``order`` must totally order a key's rows, and ``segment`` must never
    decrease along that order. The first row of a key has NULL previous
    values.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    lagged = seg.withColumns({f"prev_{v}": F.lag(v).over(w) for v in values}).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    lasts = seg.groupBy(key, "_seg").agg(F.max(F.struct(*order, *values)).alias("_last"))
    lasts = lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_seg"))).where(
        F.col("_before").isNotNull()
    ).select(key, "_seg", "_before")
    joined = lagged.join(lasts, [key, "_seg"], "left")
    return joined.withColumns(
        {f"prev_{v}": F.when(F.col("_first"), F.col(f"_before.{v}")).otherwise(F.col(f"prev_{v}")) for v in values}
    ).drop("_seg", "_first", "_before")
