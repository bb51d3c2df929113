"""Exact nearest vectors by integer inner product: tiled matrix products with a top list per tile.

Queries are handled in blocks of bounded size. A block's vectors go to every
task as one matrix; a task multiplies it with tiles of its own rows, selects
each query's best of the tile, and keeps one running list. The lists of tasks
then merge like a tree: first within groups of partitions, then per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 8192
TILE_ROWS = 512
PRODUCT_ROWS = 1024
EXACT = 1 << 53


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """True for a vector without missing, NaN or infinite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), F.lit(False))


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold them exactly below 2**53; larger ones use integers."""
    if queries.size == 0 or rows.size == 0:
        return np.zeros((len(queries), len(rows)), np.int64)
    top = int(np.abs(queries).max()) * int(np.abs(rows).max()) * queries.shape[1]
    if top < EXACT:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each line and their ids; of equal scores the smaller id first.

    Columns ascend by id, so a stable order settles ties. Only columns that
    reach a line's k-th score are sorted.
    """
    if scores.shape[1] > 4 * k:
        bound = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        above, level = scores > bound, scores == bound
        room = k - above.sum(axis=1, keepdims=True)
        chosen = above | (level & (np.cumsum(level, axis=1) <= room))
        columns = np.nonzero(chosen)[1].reshape(len(scores), k)
        ids, scores = np.take_along_axis(np.broadcast_to(ids, scores.shape), columns, 1), np.take_along_axis(scores, columns, 1)
    else:
        ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def merge(lists: DataFrame, k: int, *by: str) -> DataFrame:
    """Each group's ``k`` best rows with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for each row that ``is_query`` selects.

    Scores are inner products of the vectors scaled and rounded down to
    integers; they must fit 64 bits. Of equal scores the smaller id comes first.
    Vectors that are missing or hold missing or non-finite components take no
    part, and only vectors of equal length are compared. An id that stands in
    several rows counts once, with the greatest of its vectors.
    """
    rows = (
        vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
        .select(F.col(key).alias("vec_id"), scaled(F.col(vector), scale).alias("v"), is_query.alias("asks"))
        .groupBy("vec_id").agg(F.max("v").alias("v"), F.max("asks").alias("asks"))
    )
    asking = rows.where("asks")
    blocks = -(-asking.count() // QUERIES_PER_BLOCK)
    if not blocks:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")
    tops = []
    for block in range(blocks):
        # About QUERIES_PER_BLOCK vectors, spread by hash, whatever the number of queries.
        part = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "v").toPandas()
        groups = {
            n: (np.array(g["vec_id"], np.int64), np.array(g["v"].tolist(), np.int64).reshape(len(g), n))
            for n, g in part.groupby(part["v"].map(len))
        }
        shared = vectors.sparkSession.sparkContext.broadcast(groups)
        tops.append(rows.select("vec_id", "v").mapInArrow(top_lists(shared, k), "query_id long, vec_id long, score long"))
    lists = reduce(DataFrame.unionByName, tops).withColumn("lane", F.spark_partition_id() % 32)
    return merge(merge(lists, k, "query_id", "lane").drop("rank"), k, "query_id").select("query_id", "rank", "vec_id", "score")


def top_lists(shared, k: int):
    """A function for ``mapInArrow``: one top list per query for all the rows that a task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(column.offsets.to_numpy())
            for n in np.unique(lengths):
                if n not in shared.value:
                    continue
                at = np.flatnonzero(lengths == n)
                at = at[np.argsort(ids[at])]
                starts = column.offsets.to_numpy()[at] - column.offsets[0].as_py()
                values = column.flatten().to_numpy()
                asked, queries = shared.value[n]
                for lo in range(0, len(at), TILE_ROWS):
                    tile = values[starts[lo : lo + TILE_ROWS, None] + np.arange(n)]
                    own = ids[at[lo : lo + TILE_ROWS]]
                    for first in range(0, len(asked), PRODUCT_ROWS):
                        scores = products(queries[first : first + PRODUCT_ROWS], tile)
                        # One more than asked for, since a query may find itself.
                        top = best(own, scores, k + 1)
                        if (n, first) in lists:
                            held = lists[n, first]
                            joined = np.hstack([held[0], top[0]]), np.hstack([held[1], top[1]])
                            order = np.lexsort((joined[0], -joined[1]), axis=1)[:, : k + 1]
                            top = tuple(np.take_along_axis(x, order, 1) for x in joined)
                        lists[n, first] = top
        for (n, first), (found, scores) in lists.items():
            who = np.repeat(shared.value[n][0][first : first + len(found)], found.shape[1])
            other = found.ravel() != who
            yield pa.RecordBatch.from_pydict(
                {"query_id": who[other], "vec_id": found.ravel()[other], "score": scores.ravel()[other]}
            )

    return run
