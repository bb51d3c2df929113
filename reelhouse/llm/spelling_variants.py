"""Group words that differ by one letter, by composing finite-state machines.

Two words are near if one edit turns one into the other: a letter inserted,
deleted or replaced. Pairs are the strings that the vocabulary's acceptor,
composed with a one-edit transducer and the acceptor again, lets through.

The machine is never built whole. An edit falls into the first or the second
half of the shorter word, and the letters outside that half are copied. So the
words that agree in the copied letters form a partition, whose paths all leave
one common state of the composed machine. Each partition has a small minimised
acceptor of its own, and each pair belongs to the one partition where its
words first differ. A partition of very many words is cut again: the half in
which the edit may fall is halved.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import map_texts
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Letters are a-z and U+00C0 to U+00FF, in UTF-8 the byte C3 and another; A-Z become a-z, all else a space.
SPLIT = bytes(
    i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or 128 <= i < 192 or i == 195 else 32 for i in range(256)
)
OTHER_LETTERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
# A word of more bytes is not remembered between texts.
SHORT = 64


def letter_runs(text: bytes) -> list[bytes]:
    """The maximal runs of letters of a UTF-8 text, A-Z in lower case."""
    return (text if text.isascii() else OTHER_LETTERS.sub(b" ", text)).translate(SPLIT).split()


def zero_step(crc: np.ndarray) -> np.ndarray:
    """What a CRC-32 register without its inversions becomes when a zero byte passes."""
    return CRC_TABLE[crc & 255] ^ (crc >> 8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.int64)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ 0xEDB88320, table >> 1)
    return table


CRC_TABLE = _crc_table()


class KnownWords(dict):
    """Numbers of words, with their CRC-32 and length in bytes; forgotten at a bound."""

    LIMIT = 400_000

    def __init__(self):
        super().__init__()
        self.words: list[bytes] = []
        self.crc: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.crc.append(zlib.crc32(word))
        return number


def without_letter(word: str, i: int) -> str:
    return word[:i] + word[i + 1 :]


def count_misspelt_words(docs: DataFrame, one_in: int = 97, shortest: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(word, n)`` of all words of at least ``shortest`` letters, after about one in ``one_in`` lost a letter.

    Whether a word of a document is misspelt, and where, follows from the
    CRC-32 of ``<document id>:<word>``, so every run gives the same words. The
    CRC-32 of a text followed by a word is that of the word, combined with
    what the text's becomes after as many zero bytes; the latter is worked out
    once for each document and length.
    """
    state = {"known": KnownWords()}

    def count(keys: list, texts: list[bytes]) -> dict:
        known = state["known"]
        if len(known) > known.LIMIT:
            known = state["known"] = KnownWords()
        runs = [letter_runs(t) for t in texts]
        number = np.fromiter((known[w] for words in runs for w in words), np.int64)
        doc = np.repeat(np.arange(len(runs)), [len(words) for words in runs])
        starts = [zlib.crc32(f"{'' if k is None else k}:".encode()) for k in keys]
        shifted = np.empty((SHORT + 1, len(keys)), np.int64)
        shifted[0] = starts
        for i in range(SHORT):
            shifted[i + 1] = zero_step(shifted[i])
        used, place = np.unique(number, return_inverse=True)
        crc = np.fromiter((known.crc[i] for i in used), np.int64, len(used))[place]
        size = np.fromiter((len(known.words[i]) for i in used), np.int64, len(used))[place]
        value = crc ^ shifted[np.minimum(size, SHORT), doc]
        for i in np.flatnonzero(size > SHORT):
            value[i] = zlib.crc32(known.words[number[i]], starts[doc[i]])
        hit = value % one_in == 0
        whole = np.bincount(place[~hit], minlength=len(used))
        out = Counter()
        for i, n in zip(used[whole > 0].tolist(), whole[whole > 0].tolist()):
            if len(known.words[i]) >= shortest:
                word = known.words[i].decode()
                if len(word) >= shortest:
                    out[word] = n
        for i, v in zip(number[hit].tolist(), value[hit].tolist()):
            word = known.words[i].decode()
            if len(word) > shortest:
                out[without_letter(word, v % len(word))] += 1
        if max(map(len, known.words), default=0) > SHORT:
            state["known"] = KnownWords()
        return {"word": list(out), "n": list(out.values())}

    return map_texts(docs, count, "word string, n long", key, text).groupBy("word").agg(F.sum("n").alias("n"))


State = dict[str, "State"]


def minimal_acceptor(words: list[str]) -> State:
    """The smallest machine that accepts exactly ``words``, which ascend.

    A state maps letters to states; an accepting one also has the key ``""``.
    States from which the same endings are accepted are one.
    """
    register: dict[tuple, State] = {}
    path: list[State] = [{}]
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            path[-1][last[len(path) - 1]] = register.setdefault(tuple((c, id(s)) for c, s in state.items()), state)

    for word in words:
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        settle(shared)
        path += [{} for _ in word[shared:]]
        path[-1][""] = {}
        last = word
    settle(0)
    return path[0]


def accepts(state: State | None, word: str, start: int) -> bool:
    """True if the letters of ``word`` from ``start`` on lead from ``state`` to an accepting one."""
    for i in range(start, len(word)):
        state = state.get(word[i])
        if state is None:
            return False
    return "" in state


def one_edit_away(word: str, machine: State, shorter: bool, final: bool) -> Iterator[str]:
    """Strings of the machine that one edit makes of ``word``.

    With ``shorter``, ``word`` has the shorter length of its partition, so a
    letter is replaced or inserted; otherwise one is deleted. The edit is put
    where the two strings first differ. One behind the last letter counts only
    if ``final``, that is, if no copied letters follow.
    """
    state = machine
    end = len(word)
    for i in range(end + 1):
        letter = word[i] if i < end else None
        if shorter:
            if letter is None and not final:
                return
            for other, target in state.items():
                if other and other != letter:
                    if letter is not None and accepts(target, word, i + 1):
                        yield word[:i] + other + word[i + 1 :]
                    if accepts(target, word, i):
                        yield word[:i] + other + word[i:]
        elif letter is not None and (final if i == end - 1 else letter != word[i + 1]) and accepts(state, word, i + 1):
            yield word[:i] + word[i + 1 :]
        if letter is None:
            return
        state = state.get(letter)
        if state is None:
            return


def partitions(words: DataFrame, shortest: int, most: int) -> DataFrame:
    """``(size, start, end, shared, word, n)``: each word in every partition that may hold a word near it.

    A partition is for pairs whose shorter word has ``size`` letters and whose
    edit falls on its letters ``start`` to ``end``; ``shared`` is a hash of the
    others. Partitions of over ``most`` words are halved until none is left.
    """
    length = F.char_length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    rows = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= shortest)
        .select("word", "n", "size", F.explode(F.array(F.struct(F.lit(0).alias("start"), half.alias("end")),
                                                        F.struct(half.alias("start"), F.col("size").alias("end")))).alias("part"))
        .select("word", "n", "size", "part.start", "part.end")
    )
    place = ["size", "start", "end", "shared"]

    def placed(rows: DataFrame) -> DataFrame:
        tail = F.col("size") - F.col("end")
        shared = F.xxhash64(F.substring("word", F.lit(1), F.col("start")), F.substring("word", length - tail + 1, tail))
        return rows.withColumn("shared", shared)

    done, rows = None, placed(rows)
    while True:
        large = rows.groupBy(place).count().where((F.col("count") > most) & (F.col("end") - F.col("start") > 1)).drop("count").checkpoint()
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, place, "left_anti")
        done = small if done is None else done.unionByName(small)
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        rows = placed(
            rows.join(large, place, "left_semi")
            .withColumn("part", F.explode(F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end"))))
            .select("word", "n", "size", "part.start", "part.end")
        )


def near_words(words: DataFrame, shortest: int, most: int = 20_000) -> DataFrame:
    """``(word, n_near, form, form_n)``: how many words lie one edit away, and the most frequent of them (the smallest, if several)."""

    def compose(group: list[tuple], out: dict[str, list]) -> None:
        size, start, end = group[0][:3]
        inner: dict[tuple, dict[str, tuple]] = {}
        for *_, word, n in group:
            tail = len(word) - (size - end)
            # Words whose copied letters only share a hash stay apart.
            inner.setdefault((word[:start], word[tail:]), {})[word[start:tail]] = (word, n)
        for members in inner.values():
            if len(members) < 2:
                continue
            machine = minimal_acceptor(sorted(members))
            for middle, (word, _) in members.items():
                near = [members[m] for m in one_edit_away(middle, machine, len(word) == size, end == size)]
                if near:
                    form, n = min(near, key=lambda w: (-w[1], w[0]))
                    for name, value in zip(out, (word, len(near), form, n)):
                        out[name].append(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            out: dict[str, list] = {"word": [], "near": [], "form": [], "form_n": []}
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if group and row[:4] != group[0][:4]:
                    if len(group) > 1:
                        compose(group, out)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pydict(out, schema)
        if len(group) > 1:
            out = {name: [] for name in schema.names}
            compose(group, out)
            yield pa.RecordBatch.from_pydict(out, schema)

    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    place = ["size", "start", "end", "shared"]
    found = (
        partitions(words, shortest, most).select(*place, "word", "n").repartition(*place).sortWithinPartitions(*place)
        .mapInArrow(run, "word string, near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from ``word`` to its ``form`` end; every round doubles the steps taken.

    A form is at least twice as frequent as its word, so no path is a circle.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def group_variants(words: DataFrame, least: int = 3, shortest: int = 5, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for all words of ``(word, n)`` with ``least`` uses and ``shortest`` letters.

    A word's ``form`` is the most frequent word one edit away, if it has at
    least ``ratio`` (2 or more) times the word's uses, else missing with
    ``form_n``; ``root`` is where the forms lead in the end, the word itself
    without one. ``words`` has each word once; missing words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where((F.char_length("word") >= shortest) & (F.col("n") >= least)).select("word", "n").checkpoint()
    near = words.join(near_words(words, shortest), "word", "left")
    led = F.col("form_n") >= ratio * F.col("n")
    named = near.select(
        "word", F.when(led, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
