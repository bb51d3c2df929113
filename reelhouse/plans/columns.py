"""Describe stored tables column by column, from their data: gaps, domain, keys, and references between tables.

Every table is read once. Its cells become rows of column and value, which
collapse to one row per distinct value before anything else is asked. A column
refers to a key if all its values are found there. To see that without comparing
columns pair by pair, each value's set of columns is taken, and equal sets are
counted together; there are few of them, whatever the number of values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import ensure_checkpoint_dir


def describe_columns(tables: dict[tuple[str, str], DataFrame], missing_text: dict[str, str] | None = None) -> DataFrame:
    """One row for each column of ``tables``, which are named by layer and table.

    ``missing_text`` gives a text that stands for a missing value in a layer.
    Returns ``(layer, table_name, column_name, type, n_rows, n_missing,
    n_distinct, lowest, highest, is_key, refers_to)``. ``refers_to`` lists key
    columns of the same type in other tables of the layer, as ``table.column``.
    """
    missing_text = missing_text or {}
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    columns = [(layer, table, name, kind) for (layer, table), df in tables.items() for name, kind in df.dtypes]
    number = {c[:3]: i for i, c in enumerate(columns)}
    # Columns that can refer to each other share a scope.
    scopes = {s: i for i, s in enumerate(dict.fromkeys((layer, kind) for layer, _, _, kind in columns))}

    def cells(layer: str, table: str, df: DataFrame) -> DataFrame:
        def cell(name: str, kind: str):
            value = F.col(f"`{name}`").cast("string")
            if kind == "string" and layer in missing_text:
                value = F.when(value != missing_text[layer], value)
            return F.struct(F.lit(number[layer, table, name]).alias("c"), F.lit(scopes[layer, kind]).alias("scope"), value.alias("value"))

        return df.select(F.inline(F.array(*[cell(*c) for c in df.dtypes])))

    values = (
        reduce(DataFrame.unionByName, [cells(layer, table, df) for (layer, table), df in tables.items()])
        .groupBy("c", "scope", "value").agg(F.count("*").alias("n")).checkpoint()
    )
    real = F.col("value").isNotNull()
    figure = F.when(F.col("c").isin([i for i, c in enumerate(columns) if c[3] != "string"]), F.col("value").try_cast("double"))
    stats = values.groupBy("c").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(~real, F.col("n")).otherwise(0)).alias("n_missing"), F.count("value").alias("n_distinct"),
        F.min(figure).alias("lowest"), F.max(figure).alias("highest"), F.max(F.when(real, F.col("n"))).alias("most"),
    )
    known = (
        spark.createDataFrame([(i, *c) for i, c in enumerate(columns)], "c int, layer string, table_name string, column_name string, type string")
        .join(stats, "c", "left").fillna(0, ["n_rows", "n_missing", "n_distinct", "most"])
        .withColumn("is_key", (F.col("n_missing") == 0) & (F.col("most") <= 1)).checkpoint()
    )
    together = (
        values.where(real).groupBy("scope", "value").agg(F.sort_array(F.collect_list("c")).alias("held_by"))
        .groupBy("held_by").agg(F.count("*").alias("n"))
        .select("held_by", "n", F.explode("held_by").alias("c")).select("c", "n", F.explode("held_by").alias("key"))
        .groupBy("c", "key").agg(F.sum("n").alias("shared"))
    )
    keys = known.where("is_key").select(F.col("c").alias("key"), F.col("table_name").alias("_table"), F.concat_ws(".", "table_name", "column_name").alias("_name"))
    refers = (
        together.join(keys, "key").join(known.select("c", "table_name", "n_distinct"), "c")
        .where("shared = n_distinct and table_name != _table").groupBy("c").agg(F.sort_array(F.collect_list("_name")).alias("refers_to"))
    )
    return known.join(refers, "c", "left").select(
        "layer", "table_name", "column_name", "type", "n_rows", "n_missing", "n_distinct", "lowest", "highest", "is_key",
        F.coalesce("refers_to", F.array().cast("array<string>")).alias("refers_to"),
    )
