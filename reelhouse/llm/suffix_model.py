"""Score texts by a probabilistic suffix tree over words, next to a plain word-frequency model.

A text is its words in lower case and one end mark. A context is the last one,
two or three words before a place; the end mark stands before the first word. A
context enters the tree if it occurs often enough to be judged and if what
follows it diverges from what follows its shorter suffix. Its next-word
distribution gives up a little of each count to that suffix's.

The least counts are fixed, so the tree grows with the corpus. It is a
distributed table with one weight for every sequence of words: a text's score is
the sum of the weights of all its sequences. The most frequent sequences are
looked up in the tasks, the others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.repeated_passages import RollingHash
from reelhouse.llm.text import LOWER, map_texts, mix64
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# The end mark: a byte that UTF-8 never uses, as a word of its own.
END = b" \xff "
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
# Bytes hashed at once, so that the running sums stay in the processor's cache.
CHUNK = 1 << 16
# Sequences of at least this share of all training tokens are looked up in the tasks.
TABLE_SHARE = 2e-6
# A filter that keeps sequences without an entry out of the shuffles has at least 16 bits for each entry, 32 MB at most.
MAX_FILTER_BITS = 28
# Texts counted together.
SLICE_ROWS = 2048


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the ascending ``keys``, and which of them are really there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def words_of(texts: list[bytes]) -> np.ndarray:
    """The numbers of all words of ``texts`` in turn, with an end mark before the first text and after each."""
    data = END.join([b"", *texts, b""]).translate(LOWER)
    blank = BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(last, first[i] + CHUNK, "right")))
        out[i:j] = RollingHash(data[first[i] : last[j - 1]]).of(first[i:j] - first[i], last[i:j] - first[i])
        i = j
    return out.view(np.int64)


END_MARK = words_of([])[0]


def sequence(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The number of a sequence from those of all its words but the last and all but the first."""
    return mix64(mix64(first.view(np.uint64)) * np.uint64(3) + last.view(np.uint64)).view(np.int64)


def sequences(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, at)``: all runs of ``length`` words within a text, ``length`` being 2 or more.

    ``first`` is the number of the run without its last word, ``last`` without
    its first, and ``at`` the place of its last word in ``words``.
    """
    runs, inside = words, np.ones(max(len(words) - length + 1, 0), bool)
    for n in range(1, length - 1):
        runs = sequence(runs[:-1], runs[1:])
        inside &= words[n : n + len(inside)] != END_MARK
    at = np.flatnonzero(inside)
    return runs[at], runs[at + 1], at + length - 1


def bit_filter(keys: DataFrame) -> np.ndarray:
    """Bits of which two are set for every number in the column ``gram``; few other numbers find both set."""
    size = 1 << min(MAX_FILTER_BITS, max(10, (16 * keys.count()).bit_length()))
    slots = F.array(*[F.expr(f"shiftright(gram, {skipped}) & {size - 1}") for skipped in (0, MAX_FILTER_BITS)])
    found = (
        keys.select(F.explode(slots).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    )
    out = np.zeros(size // 64, np.int64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy()
    return out


def may_hold(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    def is_set(numbers: np.ndarray) -> np.ndarray:
        slot = numbers & (64 * len(bits) - 1)
        return (bits[slot >> 6] >> (slot & 63)) & 1 == 1

    good = is_set(grams)
    good[good] = is_set(grams[good] >> MAX_FILTER_BITS)
    return good


def count_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(word, n)``: the hash and number of every word and of the end mark."""

    def count(keys: list, texts: list[bytes]) -> dict:
        word, n = np.unique(words_of(texts)[1:], return_counts=True)
        return {"word": word, "n": n}

    return map_texts(docs, count, "word long, n long", key, text, slice_rows=SLICE_ROWS).groupBy("word").agg(F.sum("n").alias("n"))


def followers(docs: DataFrame, below: DataFrame, length: int, min_context: int, min_uses: int, key: str, text: str) -> DataFrame:
    """``(context, tail, n)``: sequences of a context of ``length`` words and one more, used ``min_uses`` times or more.

    ``tail`` is the sequence without its first word. ``below`` counts all
    sequences of ``length`` words that can be part of a frequent one. Most pairs
    of words are rare, so these are first counted by their number alone.
    """
    spark = docs.sparkSession
    bits = [bit_filter(below.where(F.col("n") >= least)) for least in (min_context, min_uses)]
    parts = spark.sparkContext.broadcast(bits)

    def candidates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        first, last, _ = sequences(words_of(texts), length + 1)
        good = may_hold(parts.value[0], first)
        good[good] = may_hold(parts.value[1], last[good])
        return first[good], last[good]

    def count(keys: list, texts: list[bytes]) -> dict:
        gram, n = np.unique(sequence(*candidates(texts)), return_counts=True)
        return {"gram": gram, "n": n}

    frequent = None
    if length == 1:
        counted = map_texts(docs, count, "gram long, n long", key, text, slice_rows=SLICE_ROWS).groupBy("gram").agg(F.sum("n").alias("n"))
        frequent = spark.sparkContext.broadcast(bit_filter(counted.where(F.col("n") >= min_uses).select("gram").checkpoint()))

    def follow(keys: list, texts: list[bytes]) -> dict:
        first, last = candidates(texts)
        gram = sequence(first, last)
        if frequent is not None:
            good = may_hold(frequent.value, gram)
            first, last, gram = first[good], last[good], gram[good]
        _, at, n = np.unique(gram, return_index=True, return_counts=True)
        return {"context": first[at], "tail": last[at], "n": n}

    return (
        map_texts(docs, follow, "context long, tail long, n long", key, text, slice_rows=SLICE_ROWS)
        .groupBy("context", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)
    )


def with_sequence(rows: DataFrame) -> DataFrame:
    """``rows`` of ``(context, tail, n)`` with the number of the whole sequence as ``gram``."""
    import pyarrow as pa

    def run(batches):
        for b in batches:
            gram = sequence(b.column(0).to_numpy(), b.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(gram)], names=["context", "tail", "n", "gram"])

    return rows.mapInArrow(run, "context long, tail long, n long, gram long")


@dataclass
class SuffixModel:
    """The size of the training texts, and each sequence's count and weights.

    ``entries`` has ``(gram, n, known, own, weight)``: ``known`` is 1 for a word
    and 0 for longer sequences, ``own`` the log10 of a word's count plus one, and
    ``weight`` what the sequence adds to the tree's score beyond that.
    ``levels`` has, for each context length, ``(context, tail, n, gram, p, left)``:
    the frequent next words, their probabilities, and what the context leaves to
    its suffix, missing if it is not in the tree.
    """

    tokens: int
    kinds: int
    entries: DataFrame
    levels: list[DataFrame]

    @property
    def total(self) -> int:
        return self.tokens + self.kinds + 1


def fit(
    docs: DataFrame,
    counts: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 3,
    min_context: int = 20,
    min_uses: int = 5,
    discount: float = 0.75,
    gain: float = 0.01,
) -> SuffixModel:
    """Learn the tree from all texts of ``docs``, whose words ``counts`` holds.

    Contexts of up to ``length`` words need ``min_context`` uses, and a next word
    ``min_uses`` after its context to have a probability of its own there.
    ``gain`` is the least divergence, in nats.
    """
    row = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("kinds")).first()
    tokens, kinds = row["tokens"] or 0, row["kinds"]
    below = counts.select(F.col("word").alias("gram"), "n", ((F.col("n") + 1) / (tokens + kinds + 1)).alias("p"))
    entries = counts.select(F.col("word").alias("gram"), "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("own"), F.lit(0.0).alias("weight"))
    levels = []
    for depth in range(1, length + 1):
        rows = (
            with_sequence(followers(docs, below, depth, min_context, min_uses, key, text))
            .join(below.where(F.col("n") >= min_context).select(F.col("gram").alias("context"), F.col("n").alias("uses")), "context")
            .join(below.where(F.col("n") >= min_uses).select(F.col("gram").alias("tail"), F.col("p").alias("suffix")), "tail")
            .checkpoint()
        )
        share = F.col("n") / F.col("uses")
        # Divergence from the suffix's distribution: frequent next words singly, the rest as one.
        rest, rest_suffix = 1 - F.sum(share), F.greatest(1 - F.sum("suffix"), F.lit(1e-9))
        held = (
            rows.groupBy("context").agg(
                (1 - F.sum((F.col("n") - discount) / F.col("uses"))).alias("left"), F.first("uses").alias("uses"),
                (F.sum(share * F.log(share / F.col("suffix"))) + F.when(rest > 1e-9, rest * F.log(rest / rest_suffix)).otherwise(0.0)).alias("diverges"),
            )
            .where(F.col("diverges") >= gain).drop("diverges").checkpoint()
        )
        own = (F.col("n") - discount) / F.col("uses")
        level = rows.join(held.drop("uses"), "context", "left").select(
            "context", "tail", "n", "gram", "suffix", "left",
            F.when(F.col("left").isNull(), F.col("suffix")).otherwise(own + F.col("left") * F.col("suffix")).alias("p"),
        ).checkpoint()
        more = held.select(F.col("context").alias("gram"), F.col("uses").alias("n"), F.log10("left").alias("weight")).unionByName(
            level.where("left is not null").select("gram", "n", F.log10(F.col("p") / (F.col("left") * F.col("suffix"))).alias("weight"))
        )
        entries = entries.unionByName(more.withColumns({"known": F.lit(0), "own": F.lit(0.0)}))
        levels.append(level)
        below = level.select("gram", "n", "p")
    entries = entries.groupBy("gram").agg(
        F.max("n").alias("n"), F.max("known").alias("known"), F.sum("own").alias("own"), F.sum("weight").alias("weight")
    ).checkpoint()
    return SuffixModel(tokens, kinds, entries, levels)


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` of every whole text of ``docs``.

    Both scores are log10 probabilities: ``base_score`` from word frequencies
    with one added to each count, ``score`` from the suffix tree. ``n_known``
    tokens occur in ``training``. A missing or empty text is an end mark alone.
    Every row is scored by its own text, also where ``key`` is missing or repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_words(training, key, text).checkpoint()
    model = fit(training, counts, key, text)
    # Nearly all single words have an entry, so only longer sequences are filtered.
    longer = bit_filter(model.entries.where("known = 0"))
    frequent = F.col("n") >= max(2.0, TABLE_SHARE * model.tokens)
    table = model.entries.where(frequent).toArrow()
    table = [table[c].to_numpy() for c in ("gram", "known", "own", "weight")]
    others = model.entries.where(~frequent)
    order = np.argsort(table[0])
    shared = docs.sparkSession.sparkContext.broadcast(([c[order] for c in table], longer))
    room, longest = float(np.log10(model.total)), len(model.levels) + 1

    def entries(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Sequences that may have an entry, the text each ends in, and the number of words of each text."""
        words = words_of(texts)
        ends = np.flatnonzero(words == END_MARK)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        grams, owners = [words[1:]], [owner]
        for length in range(2, longest + 1):
            first, last, at = sequences(words, length)
            gram = sequence(first, last)
            good = may_hold(shared.value[1], gram)
            grams.append(gram[good])
            owners.append(owner[at[good] - 1])
        return np.concatenate(grams), np.concatenate(owners), np.diff(ends)

    def in_table(keys: list, texts: list[bytes], ids: list) -> dict:
        grams, owners, sizes = entries(texts)
        at, there = lookup(shared.value[0][0], grams)
        at, owners = at[there], owners[there]
        found, own, tree = (np.bincount(owners, c[at], len(texts)) for c in shared.value[0][1:])
        return {"k": keys, "n_tokens": sizes, "found": found.astype(np.int64), "base": own - sizes * room, "tree": tree, "key": ids}

    def joined(keys: list, texts: list[bytes]) -> dict:
        grams, owners, _ = entries(texts)
        rare = ~lookup(shared.value[0][0], grams)[1]
        return {"k": np.array(keys, np.int64)[owners[rare]], "gram": grams[rare]}

    # A row is known by its key and text; equal rows are scored once.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("k"))
    values = ("n_tokens", "found", "base", "tree")
    scored = (
        map_texts(rows, in_table, "k long, n_tokens long, found long, base double, tree double, key long", "k", "text", ["key"])
        .groupBy("k").agg(F.count("*").alias("copies"), F.first("key").alias("key"), *[F.first(c).alias(c) for c in values])
    )
    rest = (
        map_texts(rows, joined, "k long, gram long", "k", "text").join(others.drop("n"), "gram")
        .groupBy("k").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "own", "weight")])
    )
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) / F.col("copies") for c in ("known", "own", "weight")}
    base = F.col("base") + more["own"]
    return scored.join(rest, "k", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("key").alias(key), "n_tokens", (F.col("found") + more["known"]).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("tree") + more["weight"]).alias("score"),
    )
