"""A manifest that proves every row of a dataset: hash trees per group under one root, and a recursive query that checks rows.

Rows are leaves. In each group they stand in order, and every two neighbours
become the hash of both (the last one alone, if nothing is left to pair it
with), until one remains. The groups' last hashes go on in the same way, to the
root. The built levels are stored as rows that link a node to the node eight
levels further up, with the hashes that stand beside the path. A recursive
query climbs these links from every leaf, appends what it passes and folds the
leaf's hash upwards. A row is sound if this gives the root.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Levels that one stored link spans; a block of two to this power siblings is hashed at a time.
SPAN = 8

CLIMB_SQL = """
WITH RECURSIVE climb (row, node, hash, proof, subroot) AS (
  SELECT row, up,
         aggregate(path, hash, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
         aggregate(path, X'', (p, s) -> concat(p, s.before, s.after)),
         CAST(NULL AS BINARY)
  FROM leaves
  UNION ALL
  SELECT c.row, l.up,
         aggregate(l.path, c.hash, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
         aggregate(l.path, c.proof, (p, s) -> concat(p, s.before, s.after)),
         coalesce(c.subroot, l.subroot)
  FROM climb c JOIN links l ON c.node = l.node
)
SELECT row, hash, proof, subroot FROM climb WHERE node = :root
"""


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values as text, each after its length in bytes and a colon; ``-`` for a missing one."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def text_of(digest: str) -> Column:
    """Digests in a row as lower-case hex. Tables hold the bytes themselves, which take half the room."""
    return F.lower(F.hex(digest))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place overall (``leaf``), where their group begins (``tree``), and its rows (``size``).

    Groups and the rows in them ascend, missing values first. Ranges of rows
    are sorted side by side; a small table of their lengths gives the places.
    """
    row = F.monotonically_increasing_id()
    dealt = (
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumns({"_part": F.shiftright(row, 33), "_at": row.bitwiseAND((1 << 33) - 1)}).checkpoint()
    )
    pieces = dealt.groupBy("_part", group).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    parts = pieces.groupBy("_part").agg(F.sum("_n").alias("_n")).sort("_part").toArrow().to_pydict()
    before = [0]
    for n in parts["_n"]:
        before.append(before[-1] + n)
    offsets = rows.sparkSession.createDataFrame(list(zip(parts["_part"], before)), "_part long, _before long")
    pieces = pieces.join(F.broadcast(offsets), "_part")
    groups = pieces.groupBy(group).agg(F.min(F.col("_before") + F.col("_first")).alias("tree"), F.sum("_n").alias("size"))
    known = pieces.join(groups.withColumnRenamed(group, "_g"), F.col(group).eqNullSafe(F.col("_g"))).select(
        F.col("_part").alias("_p"), "_g", "_before", "tree", "size"
    )
    same = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    return dealt.join(known, same).withColumn("leaf", F.col("_before") + F.col("_at")).drop("_part", "_at", "_p", "_g", "_before")


def joined_hash(*hashes: bytes) -> bytes:
    """The hash of some hashes, read as hex text one after the other."""
    return hashlib.sha256(b"".join(hashes).hex().encode()).digest()


def fold_block(hashes: list[bytes], spans: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """The hash ``spans`` levels above a block of siblings, and for each of them what stands before and after it on the way."""
    paths: list[list[tuple[bytes, bytes]]] = [[] for _ in hashes]
    level = hashes
    for depth in range(spans):
        for i, path in enumerate(paths):
            at = i >> depth
            if at % 2:
                path.append((level[at - 1], b""))
            else:
                path.append((b"", level[at + 1] if at + 1 < len(level) else b""))
        level = [joined_hash(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


LINK = pa.schema([
    ("node", pa.int64()), ("up", pa.int64()), ("tree", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("hash", pa.binary()),
    ("path", pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))),
])


def link_up(nodes: DataFrame, level: int) -> DataFrame:
    """Link each of ``(node, tree, place, size, hash)`` to the node ``SPAN`` levels up, or to the last one of its tree if that is nearer.

    ``tree``, ``place``, ``size`` and ``hash`` of the result are those of the
    upper node. Its number tells the round of linking and its place.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in LINK.names}
            for tree, block, size, members in zip(*[c.to_pylist() for c in batch.columns]):
                members.sort(key=lambda m: m["place"])
                spans = min(SPAN, (size - 1).bit_length())
                top, paths = fold_block([m["hash"] for m in members], spans)
                for m, path in zip(members, paths):
                    values = (m["node"], (level << 56) + tree + block, tree, block, -(-size >> SPAN), top, path)
                    for name, value in zip(out, values):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, LINK)

    blocks = nodes.groupBy("tree", F.shiftright("place", SPAN).alias("block"), "size").agg(F.collect_list(F.struct("place", "node", "hash")).alias("members"))
    return blocks.mapInArrow(
        fold, "node long, up long, tree long, place long, size long, hash binary, path array<struct<before: binary, after: binary>>"
    )


def no_links(spark: SparkSession) -> DataFrame:
    """No links."""
    return spark.createDataFrame([], "node long, up long, path array<struct<before: binary, after: binary>>")


def climb_trees(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """All links from ``nodes`` up to the last node of each tree, those last nodes, and the next free level."""
    links, tops = [], []
    while True:
        tops.append(nodes.where("size = 1"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return links, reduce(DataFrame.unionByName, tops), level
        linked = link_up(nodes, level).checkpoint()
        links.append(linked.select("node", "up", "path"))
        # One member of each block stands for the node above it.
        nodes = linked.groupBy("up").agg(*[F.first(c).alias(c) for c in ("tree", "place", "size", "hash")]).withColumnRenamed("up", "node")
        level += 1


def verify_rows(rows: DataFrame, columns: list[str], group: str, order: list[str], found: dict[str, Column] | None = None) -> DataFrame:
    """``(group, *order, leaf, subroot, root, proof, folded_root, verified)`` for every row.

    The trees are built over ``columns`` as ``rows`` has them, missing values
    included; groups ascend by ``group`` and the rows in them by ``order``,
    missing values first. ``found`` gives what some columns hold by now: each
    row is hashed anew with it, folded up along its proof and compared with the
    root. All hashes are lower-case hex; ``proof`` is the hashes beside the
    row's path, from the leaf to the root. Equal rows are leaves of their own.
    Without rows there is no root and no result.
    """
    spark = rows.sparkSession
    root_dir = ensure_checkpoint_dir(spark)
    changed = [(found or {}).get(c, F.col(c)) for c in columns]
    same = reduce(Column.__and__, [a.eqNullSafe(F.col(c)) for a, c in zip(changed, columns)])
    leaf = row_hash([F.col(c) for c in columns])
    keys = list(dict.fromkeys([group, *order]))
    hashed = rows.select(*keys, leaf.alias("_leaf"), F.when(~same, row_hash(changed)).alias("_found")).checkpoint()
    places = numbered(hashed, group, [*order, "_leaf", "_found"]).checkpoint()
    nodes = places.select(F.col("leaf").alias("node"), "tree", (F.col("leaf") - F.col("tree")).alias("place"), "size", F.col("_leaf").alias("hash"))
    links, tops, level = climb_trees(nodes, 1)
    subroots = numbered(tops.select("node", "hash", F.col("tree").alias("first"), F.lit(0).alias("all")), "all", ["first"])
    upper = subroots.select("node", "tree", F.col("leaf").alias("place"), "size", "hash").checkpoint()
    more, last, _ = climb_trees(upper, level)
    root = last.first()
    if root is None:
        root = {"node": -1, "hash": None}
    # Links that leave a group's last node tell its hash.
    leaving = reduce(DataFrame.unionByName, more[:1], no_links(spark)).join(upper.select("node", F.col("hash").alias("subroot")), "node")
    above = reduce(DataFrame.unionByName, links[1:] + more[1:], no_links(spark)).withColumn("subroot", F.lit(None).cast("binary"))
    # The links of the leaves themselves, by far the most, go with their rows.
    row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col("_leaf").alias("leaf"))
    own = reduce(DataFrame.unionByName, links[:1], no_links(spark)).withColumnRenamed("node", "leaf")
    leaves = places.select("leaf", row.alias("row"), F.coalesce("_found", "_leaf").alias("hash")).join(own, "leaf", "left").select(
        "row", "hash", F.coalesce("up", "leaf").alias("up"), F.coalesce("path", F.from_json(F.lit("[]"), own.schema["path"].dataType)).alias("path")
    )

    # A session of its own, so that its limit of rows can be lifted; shared storage hands the tables over.
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    folder = f"{root_dir}/manifest-{uuid.uuid4().hex}"
    for name, table in {"links": above.unionByName(leaving), "leaves": leaves}.items():
        table.write.parquet(f"{folder}/{name}")
        session.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
    session.sql(CLIMB_SQL, args={"root": root["node"]}).write.parquet(f"{folder}/climbed")
    top = F.lit(root["hash"].hex() if root["hash"] else None)
    return spark.read.parquet(f"{folder}/climbed").select(
        *[F.col(f"row.k{i}").alias(k) for i, k in enumerate(keys)], text_of("row.leaf").alias("leaf"),
        F.coalesce(text_of("subroot"), top).alias("subroot"), top.alias("root"), text_of("proof").alias("proof"),
        text_of("hash").alias("folded_root"), (text_of("hash") == top).alias("verified"),
    )
