"""Remove every passage that stands elsewhere too: suffixes sorted by their leading tokens, neighbours compared.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place, in the same document or in any other. That is decided per start:
the suffix beginning there, cut after ``length`` bytes, must equal another.

Sorting every suffix of a corpus would move many times its size, so two steps
come first. Neighbouring starts whose strings share the same rarest gram (the
smallest of the gram hashes inside the string) form a run, and equal strings
always lie in runs with equal grams. A run whose gram appears nowhere else has
no repeated start; a run whose whole text is found again is repeated
throughout. Other runs are cut into blocks, counted from the gram's place, and
these are judged alike. Only the starts of blocks that are still open, at the
borders of repeated passages, are sorted.

A suffix is written as two tokens, the hashes of its halves. Sampled splitters
deal suffixes out by range of their tokens, so equal ones come together, or
next to each other when a very frequent one fills several ranges. Each range is
sorted by the first token and, where that is equal, by the second; neighbours
are compared, and the borders of ranges with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import map_texts, mix64
from reelhouse.sources.warehouse import ensure_checkpoint_dir

GRAM = 32
# Slots of the sieve for ids: 8 MB at most.
SLOTS = 1 << 20
# Starts in a block of an open run.
BLOCK = 32
BASE = 0x9E3779B97F4A7C15
VALUES = mix64(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any stretch of a text from one running sum; equal bytes give equal hashes anywhere."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text)
        if n >= len(RollingHash.powers):
            size = max(2 * n, 1 << 17)
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES[np.frombuffer(text, np.uint8)] * self.powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every stretch of ``length`` bytes, in order of their starts."""
        n = len(self.sums) - length
        return mix64((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima within blocks."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs(text: bytes, length: int) -> list[np.ndarray]:
    """``first, last, place, gram, span, again`` of each run: its starts, its gram and where that stands, a hash of
    its whole text, and whether the gram stands in it more than once."""
    if len(text) < length:
        return [np.empty(0, np.int64)] * 6
    rolling = RollingHash(text)
    grams = rolling.all(GRAM)
    rarest = sliding_min(grams, length - GRAM + 1)
    first = np.flatnonzero(np.append(True, rarest[1:] != rarest[:-1]))
    last = np.append(first[1:], len(rarest)) - 1
    gram = rarest[first]
    place, again = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    for i, (lo, hi) in enumerate(zip(first, last + length - GRAM + 1)):
        found = np.flatnonzero(grams[lo:hi] == gram[i])
        place[i], again[i] = lo + found[0], len(found) > 1
    return [first, last, place, gram.view(np.int64), rolling.of(first, last + length).view(np.int64), again]


def blocks(text: bytes, length: int, first: list, last: list, place: list, gram: list, again: list) -> list[list]:
    """The same for the blocks of open runs.

    All strings of a block have a core in common, which takes the gram's part:
    if it is found nowhere else, neither is any of them. Blocks of equal
    strings lie alike only if their runs hold the gram once; else it stays.
    """
    out: list[list] = [[], [], [], [], [], []]
    rolling = RollingHash(text)
    for f, l, p, g, more in zip(first, last, place, gram, again):
        aligned = np.arange(f - (f - p) % BLOCK, l + 1, BLOCK)
        starts, ends = np.maximum(aligned, f), np.minimum(aligned + BLOCK - 1, l)
        core = np.full(len(starts), g) if more else rolling.of(aligned + BLOCK - 1, aligned + length).view(np.int64)
        span = rolling.of(starts, ends + length).view(np.int64)
        for column, values in zip(out, (starts, ends, np.full(len(starts), p), core, span, np.full(len(starts), more))):
            column.append(values)
    return [np.concatenate(c) for c in out]


RUN = ("first", "last", "place", "gram", "span", "again")
OPEN = ("first", "last", "place", "gram", "again")
RUN_SCHEMA = "k long, " + ", ".join(f"{c} long" for c in RUN)


def judge(rows: DataFrame) -> DataFrame:
    """Add ``repeated`` (the whole text of the run is found again) and ``open`` (its starts must be looked at singly).

    A repeated run takes part further on, through one of its copies, where
    others with its gram are open.
    """
    rows = rows.where("gram is not null and span is not null")
    texts = rows.groupBy("gram", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("k", "first")).alias("speaker"), F.max("again").alias("again")
    )
    # Both sides of the join below use all columns of ``texts``, so its shuffle is made once.
    grams = texts.groupBy("gram").agg(
        F.sum("copies").alias("uses"), F.max("again").alias("any_again"), F.min(F.struct("copies", "speaker")).alias("fewest")
    ).where("uses > 1 or any_again > 0")
    known = texts.join(grams, "gram").select(
        "gram", "span", "copies", "speaker", F.greatest("again", "any_again").alias("more"), F.col("fewest.copies").alias("fewest")
    )
    me = F.struct("k", "first") == F.col("speaker")
    return rows.drop("again").join(known, ["gram", "span"]).select(
        "k", *RUN[:4], F.col("more").alias("again"), (F.col("copies") > 1).alias("repeated"),
        ((F.col("copies") == 1) | (me & (F.col("fewest") == 1))).alias("open"),
    ).where("repeated or open")


def sorted_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of sorted suffixes that equal a neighbour, and the first and last suffix of the range as its borders."""
    held = None
    top = True
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.append(h, c) for h, c in zip(held, columns)]
        one, two, k, start = columns
        if not len(k):
            continue
        same = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
        equal = np.append(same, False) | np.append(False, same)
        border = np.zeros(len(k), bool)
        border[0] = top
        keep = equal | border
        yield neighbours_batch(one, two, k, start, border, equal, keep)
        held, top = [c[-1:] for c in columns], False
    if held is not None:
        yes = np.ones(1, bool)
        yield neighbours_batch(*held, yes, ~yes, yes)


def neighbours_batch(one, two, k, start, border, equal, keep) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "k": k[keep], "start": pa.array(start[keep], mask=~equal[keep]),
        "border": pa.array(start[keep], mask=~border[keep]),
        "one": pa.array(one[keep], mask=~border[keep]), "two": pa.array(two[keep], mask=~border[keep]),
    })


def repeated_starts(suffixes: DataFrame) -> DataFrame:
    """``(k, first, last)`` for the suffixes ``(one, two, k, start)`` that equal another."""
    found = (
        suffixes.repartitionByRange("one", "two", "k", "start").sortWithinPartitions("one", "two", "k", "start")
        .mapInArrow(sorted_neighbours, "k long, start long, border long, one long, two long")
        .groupBy("k").agg(
            F.array_distinct(F.collect_list("start")).alias("starts"),
            F.collect_list(F.when(F.col("border").isNotNull(), F.struct("border", "one", "two"))).alias("borders"),
        ).checkpoint()
    )
    # Two borders for each range.
    borders = found.select("k", F.inline("borders")).distinct()
    met = borders.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1")
    across = borders.join(met, ["one", "two"]).select("k", F.col("border").alias("first"), F.col("border").alias("last"))
    return found.select("k", F.explode("starts").alias("first")).select("k", "first", F.col("first").alias("last")).union(across)


def sieve(texts: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Texts that may be among ``wanted`` (``left_semi``) or surely are not (``left_anti``), told without a shuffle.

    Ids fall into a fixed number of slots, and only the list of used slots is
    sent to the tasks. With more wanted ids than slots, more texts get through.
    """
    slot = F.pmod(F.xxhash64("k"), F.lit(SLOTS))
    used = wanted.select(slot.alias("slot")).distinct()
    return texts.join(F.broadcast(used), slot == F.col("slot"), how)


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept, kept_text)``: the bytes that are left of every document.

    ``kept_text`` is the same as text, without characters of which a part was removed.

    Removed is every byte inside a string of ``length`` bytes that starts at
    another place too, judged on the texts as given. Missing and empty texts
    have no bytes, and texts shorter than ``length`` stay whole. ``key`` is an
    integer; rows that repeat one are copies of each other's place and lose
    what any of them repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))

    def split(keys: list, texts: list[bytes]) -> dict:
        found = [runs(t, length) for t in texts]
        return {"k": [k for k, f in zip(keys, found) for _ in f[0]], **{c: np.concatenate([f[i] for f in found]) for i, c in enumerate(RUN)}}

    first = judge(map_texts(docs, split, RUN_SCHEMA, key, text)).checkpoint()

    def opened(rows: DataFrame) -> DataFrame:
        lists = rows.where("open").groupBy("k").agg(F.collect_list(F.struct(*OPEN)).alias("r"))
        return sieve(texts, lists, "left_semi").join(lists, "k").select("k", "text", *[F.col(f"r.{c}").alias(c) for c in OPEN])

    def cut(keys: list, texts: list[bytes], *columns: list) -> dict:
        found = [blocks(t, length, *c) for t, *c in zip(texts, *columns)]
        return {"k": [k for k, f in zip(keys, found) for _ in f[0]], **{c: np.concatenate([f[i] for f in found]) for i, c in enumerate(RUN)}}

    second = judge(map_texts(opened(first), cut, RUN_SCHEMA, "k", "text", OPEN)).checkpoint()

    def suffix(keys: list, texts: list[bytes], first: list, last: list) -> dict:
        out: dict[str, list] = {"one": [], "two": [], "k": [], "start": []}
        for k, t, f, l in zip(keys, texts, first, last):
            starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(f, l)]))
            rolling = RollingHash(t)
            half = starts + length // 2
            for name, values in zip(out, (rolling.of(starts, half), rolling.of(half, starts + length), np.full(len(starts), k), starts)):
                out[name].append(values.view(np.int64))
        return {name: np.concatenate(v) for name, v in out.items()}

    third = repeated_starts(map_texts(opened(second), suffix, "one long, two long, k long, start long", "k", "text", RUN[:2]))
    covered = (
        first.where("repeated").select("k", "first", "last").union(second.where("repeated").select("k", "first", "last")).union(third)
        .groupBy("k").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    )

    def remove(keys: list, texts: list[bytes], first: list, last: list) -> dict:
        out: dict[str, list] = {"k": keys, "n_bytes": [len(t) for t in texts], "n_removed": [], "n_spans": [], "kept": []}
        for t, f, l in zip(texts, first, last):
            edges = np.zeros(len(t) + 1, np.int64)
            if f:
                np.add.at(edges, np.asarray(f), 1)
                np.add.at(edges, np.asarray(l) + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept"].append(np.frombuffer(t, np.uint8)[~gone].tobytes() if f else t)
        return {**out, "kept_text": [t.decode(errors="ignore") for t in out["kept"]]}

    schema = "k long, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string"
    covered = covered.checkpoint()
    touched = sieve(texts, covered, "left_semi").join(covered, "k", "left")
    none = F.array().cast("array<bigint>")
    whole = sieve(texts, covered, "left_anti").select("k", "text", none.alias("first"), none.alias("last"))
    return map_texts(touched.union(whole), remove, schema, "k", "text", ["first", "last"]).withColumnRenamed("k", key)
