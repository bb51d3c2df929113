"""Shared plumbing of the text operators: whole documents in, one or more rows out, Arrow batch by batch.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; ``bytes.split()`` splits at exactly these six.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows handled at once inside a task, so that Python holds few texts besides the Arrow batch.
SLICE_ROWS = 256

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

Rows = dict[str, object]


def map_texts(
    docs: DataFrame,
    fn: Callable[[list, list[bytes]], Rows],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
    extra: Iterable[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``fn(keys, texts, *extra columns)`` to slices of ``docs``; it returns columns by name.

    Texts arrive as UTF-8 bytes, a missing text as ``b""``. Only the named
    columns are read, so other columns of ``docs`` never matter.
    """
    names = [key, text, *extra]
    narrow = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema = None
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                texts = [t or b"" for t in part.column(1).cast(pa.large_binary()).to_pylist()]
                cols = fn(part.column(0).to_pylist(), texts, *[part.column(i).to_pylist() for i in range(2, len(names))])
                out_schema = out_schema or arrow_schema(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[f.name], type=f.type) for f in out_schema], schema=out_schema
                )

    return narrow.mapInArrow(run, schema)


ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "bigint": pa.int64(), "array<string>": pa.list_(pa.string()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a ``name type, name type`` list."""
    return pa.schema([(n, ARROW_TYPES[t]) for n, t in (part.split() for part in ddl.split(", "))])


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over their whole range (a bijection, so distinct stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound; every task computes the same values."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.LIMIT:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` neighbouring word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[i : i + n]
    return mix64(out)
