"""Near duplicates by min-max hashing, with every link confirmed on the full shingle sets.

A permutation of all hashes gives a document two values, its smallest and its
largest shingle under it, so a signature needs half the permutations. Bands of
the signature put similar documents into common buckets. A bucket links its
members to its smallest one, never each with each:

1. Equal sets become one class, whose smallest id stands for all.
2. Members are compared with the smallest member of each of their buckets,
   unless the sizes or a short form of the signatures rule a link out.
3. A bucket whose members then still lie in different components may hide a
   link between two of them. These few documents are signed again, with so long
   bands that only close ones meet, and those of different components are
   compared.

The links found give the components. Only the texts of compared documents are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.repeated_passages import sieve
from reelhouse.llm.text import LOWER, WordHashes, map_texts, mix64, window_hashes
from reelhouse.operators.graph import linked_components
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Values of a signature; the bands use the first of them.
SIGNATURE = 192
# Number and length of the bands that part documents left open. A link at 75 % shares one with probability 0.994.
LONG_BANDS = 160, 12
# Members compared with one copy of a shared partner's set.
GROUP_ROWS = 2000


def shingles(text: bytes, hashes: WordHashes, width: int) -> np.ndarray:
    """Distinct hashed runs of ``width`` words, ascending; all words as one run if there are fewer; none without words."""
    words = hashes.of(text.translate(LOWER).split())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def signature(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest and largest value of a set under ``length / 2`` permutations, in turns."""
    factors = mix64(np.arange(1, length // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((length // 2, 2), np.uint64)
    # So many permutations at once that their values stay in the processor's cache.
    step = max(1, 32768 // len(values))
    for i in range(0, len(factors), step):
        permuted = factors[i : i + step, None] * values
        permuted ^= permuted >> np.uint64(32)
        permuted.min(axis=1, out=out[i : i + step, 0])
        permuted.max(axis=1, out=out[i : i + step, 1])
    return out.ravel()


def band_keys(signed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of ``rows`` values of a signature."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signed[: bands * rows].reshape(bands, rows).T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def short_form(signed: np.ndarray) -> np.ndarray:
    """Four bits of every value of a signature, sixteen values to a 64-bit integer."""
    bits = (mix64(signed) & np.uint64(15)).reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(bits, axis=1).view(np.int64)


def agreeing(x: str, y: str, length: int) -> Column:
    """How many values of two signatures agree in their short forms."""
    differ = F.lit(0)
    for i in range(length // 16):
        d = F.col(x)[i].bitwiseXOR(F.col(y)[i])
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(d)
    return F.lit(length) - differ


def signatures(docs: DataFrame, key: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """``(k, n, whole, keys, short)``: size and hash of each document's set, its band keys and its short signature."""
    hashes = WordHashes()

    def sign(keys: list, texts: list[bytes]) -> dict:
        out = {"k": keys, "n": [], "whole": [], "keys": [], "short": []}
        for t in texts:
            values = shingles(t, hashes, width)
            n = len(values)
            signed = signature(values, SIGNATURE) if n else None
            out["n"].append(n)
            out["whole"].append(int(np.bitwise_xor.reduce(mix64(values + np.uint64(n))).view(np.int64)) if n else 0)
            out["keys"].append(band_keys(signed, bands, rows) if n else [])
            out["short"].append(short_form(signed) if n else [])
        return out

    return map_texts(docs, sign, "k long, n long, whole long, keys array<long>, short array<long>", key, text)


def compare(docs: DataFrame, pairs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``(a, b, common, total)``: sizes of intersection and union of the full sets of each pair ``a < b``.

    Each ``b`` travels once per pair to where its partner ``a`` is. A partner
    of very many is copied to several places, each with a part of them.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    sent = pairs.join(sizes, "a").select(F.col("b").alias("k"), "a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"))
    own = sizes.select(F.col("a").alias("k"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    places = sent.union(own).groupBy("k").agg(F.collect_list(F.struct("a", "part")).alias("places"))
    places = places.checkpoint()
    texts = sieve(docs.select(F.col(key).alias("k"), F.col(text).alias("text")), places, "left_semi").join(places, "k")
    hashes = WordHashes()

    def sets(keys: list, texts: list[bytes], a: list, part: list) -> dict:
        packed = [shingles(t, hashes, width).tobytes() for t in texts]
        return {"a": [x for p in a for x in p], "part": [x for p in part for x in p],
                "b": [k for k, p in zip(keys, a) for _ in p], "set": [s for s, p in zip(packed, a) for _ in p]}

    spread = texts.select("k", "text", F.col("places.a").alias("a"), F.col("places.part").alias("part"))
    rows = map_texts(spread, sets, "a long, part int, b long, set binary", "k", "text", ["a", "part"])

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, own = None, None
        for batch in batches:
            out: dict[str, list] = {"a": [], "b": [], "common": [], "total": []}
            for a, part, b, data in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, part) != place:
                    place, own = (a, part), np.frombuffer(data, np.uint64)  # its own set comes first, as a < b
                if a != b:
                    other = np.frombuffer(data, np.uint64)
                    at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                    common = int((own[at] == other).sum())
                    for name, value in zip(out, (a, b, common, len(own) + len(other) - common)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out)

    return (
        rows.repartition("a", "part").sortWithinPartitions("a", "part", "b")
        .mapInArrow(overlaps, "a long, b long, common long, total long")
    )


def differing_bits(x: str, y: str, longs: int) -> Column:
    """How many bits of two arrays of 64-bit integers differ."""
    return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(longs)), F.lit(0))


def close_pairs(docs: DataFrame, open_: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Pairs ``(k, k2)`` of documents in ``(k, n, c)`` that share a long band but not the component ``c``, and may be linked.

    In a bucket, the members of its largest component meet only the others, so
    a large group of near copies is not paired with itself. One bit of each of
    the many values of a signature tells the similarity of a pair to within a
    few hundredths, which rules out most pairs without their texts.
    """
    hashes = WordHashes()
    bands, rows = LONG_BANDS

    def sign(keys: list, texts: list[bytes]) -> dict:
        sets = [shingles(t, hashes, width) for t in texts]
        signed = [signature(s, bands * rows) if len(s) else None for s in sets]
        bits = [np.packbits((mix64(s) & np.uint64(1)).astype(bool)).view(np.int64) if s is not None else [] for s in signed]
        return {"k": keys, "keys": [band_keys(s, bands, rows) if s is not None else [] for s in signed], "bits": bits}

    texts = sieve(docs.select(F.col(key).alias("k"), F.col(text).alias("text")), open_, "left_semi").join(open_.select("k"), "k")
    signed = map_texts(texts, sign, "k long, keys array<long>, bits array<long>", "k", "text").dropDuplicates(["k"]).join(open_, "k").checkpoint()
    member = signed.select("k", "c", F.explode("keys").alias("bucket"))
    sizes = member.groupBy("bucket", "c").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("bucket").agg(F.max_by("c", F.struct("members", "c")).alias("top"), F.count("*").alias("kinds")).where("kinds > 1").drop("kinds")
    member = member.join(largest, "bucket").drop("c").join(signed.select("k", "n", "c", "bits"), "k").checkpoint()
    other = member.select("bucket", *[F.col(c).alias(f"{c}2") for c in ("k", "n", "c", "bits")])
    apart = (F.col("c") != F.col("c2")) & ((F.col("c2") == F.col("top")) | (F.col("k") < F.col("k2")))
    alike = 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")
    # Bits of a linked pair differ in at most so many places, but for 1 pair in 30,000.
    length, share = bands * rows, (1 - percent / 100) / 2
    most = length * share + 4 * (length * share * (1 - share)) ** 0.5
    return (
        member.where("c != top").join(other, "bucket").where(apart & alike & (differing_bits("bits", "bits2", length // 64) <= most))
        .select("k", "k2")
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
    bands: int = 32,
    rows: int = 4,
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every document.

    Documents whose sets of ``width``-word shingles (in lower case) share at
    least ``percent`` % of their union are linked, and a component takes its
    smallest id, whose document is kept. Texts with fewer words are one
    shingle; missing and empty texts are linked with nothing. ``key`` is an
    integer that identifies a document; rows that repeat one are one document,
    judged by the greatest of their texts. With the default bands, a link at
    the threshold shares a bucket with probability 0.99999.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs, key, text, width, bands, rows).checkpoint()
    classes = signed.where("n > 0").groupBy("whole", "n").agg(F.min("k").alias("first"))
    named = signed.select("k", "n", "whole").join(classes, ["whole", "n"], "left").select("k", "n", F.coalesce("first", "k").alias("first"))
    heads = signed.where("n > 0").join(classes, ["whole", "n"]).where("k = first").dropDuplicates(["k"])
    buckets = heads.select(F.explode("keys").alias("bucket"), "k")
    smallest = buckets.groupBy("bucket").agg(F.min("k").alias("k2"), F.count("*").alias("members")).where("members > 1")
    shared = buckets.join(smallest, "bucket").checkpoint()
    signs = signed.select("k", "n", "short").where("n > 0").dropDuplicates(["k"])

    def with_signs(pairs: DataFrame) -> DataFrame:
        return pairs.join(signs, "k").join(signs.select(*[F.col(c).alias(f"{c}2") for c in signs.columns]), "k2")

    # Signatures of a linked pair agree in at least so many values, but for 1 pair in 30,000.
    agree = percent / 100 + (1 - percent / 100) / 16
    least = SIGNATURE * agree - 4 * (SIGNATURE * agree * (1 - agree)) ** 0.5
    possible = (100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")) & (agreeing("short", "short2", SIGNATURE) >= least)

    def links_among(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("k", "k2").alias("a"), F.greatest("k", "k2").alias("b")).distinct().checkpoint()
        return compare(docs, ordered, key, text, width).where(100 * F.col("common") >= percent * F.col("total")).select("a", "b").checkpoint()

    links = links_among(with_signs(shared.where("k != k2").select("k", "k2").distinct()).where(possible))
    groups = linked_components(links).checkpoint()
    # In a bucket of two, both have been compared.
    member = shared.where("members > 2").select("bucket", "k").join(groups, F.col("k") == F.col("node"), "left").withColumn("c", F.coalesce("component", "k"))
    mixed = member.groupBy("bucket").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("bucket")
    open_ = member.join(mixed, "bucket", "left_semi").select("k", "c").distinct().join(signs.drop("short"), "k").checkpoint()
    final = linked_components(links.union(links_among(close_pairs(docs, open_, key, text, width, percent))))
    component = F.coalesce("component", "first")
    return (
        named.join(final, F.col("first") == F.col("node"), "left")
        .select(F.col("k").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("k") == component).alias("kept"))
    )
