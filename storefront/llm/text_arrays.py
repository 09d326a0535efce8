"""Texts of an Arrow batch as flat byte arrays, and vectorised work on them inside tasks.

A batch's string column already is one run of UTF-8 bytes with offsets. The helpers here cut
it into words, hash any span of bytes or words in constant time, and pass whole blocks of
documents through one numpy function, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that one numpy step works on; one longer document makes a longer step. The step's
#: arrays take some 50 times as much, in each of an executor's Python workers.
BLOCK_BYTES = 512 << 10

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class SpanHashes:
    """64-bit hashes of any span of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHashes:
        return cls(_BYTE_VALUES[data])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Texts:
    """Documents as one byte array; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Texts of a string column; null counts as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        if len(offsets) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
        """Ranges of documents of at most ``max_bytes`` together, or one longer document."""
        lo = 0
        while lo < len(self):
            hi = int(np.searchsorted(self.offsets, self.offsets[lo] + max_bytes, side="right")) - 1
            hi = min(max(hi, lo + 1), len(self))
            yield lo, hi
            lo = hi

    def part(self, lo: int, hi: int) -> Texts:
        first = self.offsets[lo]
        return Texts(self.data[first : self.offsets[hi]], self.offsets[lo : hi + 1] - first)

    def words(self, separator: np.ndarray = WHITE_SPACE) -> Words:
        """Maximal runs of bytes outside ``separator``; words end at document borders."""
        inside = ~separator[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(first)
        return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Word i is bytes ``starts[i]:ends[i]``; document d owns words ``bounds[d]:bounds[d + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_document(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_document)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        return np.repeat(self.bounds[1:], self.per_document) - np.arange(len(self))


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all runs ``starts[i], starts[i] + 1, ...`` of ``lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the spans ``starts[i]:ends[i]``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each range ``bounds[i]:bounds[i + 1]``, with their bounds; sorts in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.append(0, np.cumsum(new))[bounds]


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each document's range of positions."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column whose row i holds the next ``lengths[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)


def join_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each of the words' owners, joined by one blank."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    out = np.append(data, np.uint8(0))[gather_runs(starts, lengths)]
    ends = np.cumsum(lengths)
    out[ends - 1] = 0x20
    counts = per_document(keep, words.bounds)
    last = np.cumsum(counts)[counts > 0] - 1  # no blank after a text's last word
    solid = np.ones(len(out), dtype=bool)
    solid[ends[last] - 1] = False
    sizes = np.diff(np.append(0, ends)[np.append(0, np.cumsum(counts))]) - (counts > 0)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(words.bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out[solid])]).cast(pa.string())


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start in it, length) of the maximal runs of set flags; none crosses documents."""
    cut = np.zeros(len(flags) + 1, dtype=bool)
    cut[bounds] = True
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1] | cut[1:-1]
    last[:-1] &= ~flags[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    return owner, starts - bounds[owner], np.flatnonzero(last) + 1 - starts


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def spans_array(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    owner, starts, lengths = runs(flags, bounds)
    values = pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths)], names=["start", "length"])
    return list_array(values, np.bincount(owner, minlength=len(bounds) - 1))


def map_texts(
    docs: DataFrame, fields: list[T.StructField], work: Callable[[Texts], list[pa.Array]], text_col: str = "text"
) -> DataFrame:
    """Apply ``work`` to every text; rows keep their order and their own columns.

    Returns column ``row``, a struct of all input columns, beside the new ``fields``: names
    of the input can therefore not clash with those of the result.
    """
    schema = T.StructType([T.StructField("row", docs.schema), *fields])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            texts = Texts.of(pc.struct_field(rows, [text_col]))
            for lo, hi in texts.blocks():
                yield pa.RecordBatch.from_arrays([rows.slice(lo, hi - lo), *work(texts.part(lo, hi))], names=names)

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(run, schema)
