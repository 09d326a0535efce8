"""Remove long strings that occur more than once anywhere in a collection.

Places whose next ``length`` bytes are equal are found by hashes, in three passes that refine groups
of places; what stands alone after one pass drops out of the next:

1. the anchor, the 32-byte string of lowest hash among the next ``length`` bytes, which equal
   places share;
2. the stretch, all text of neighbouring places with one anchor: a repeated stretch settles
   all of them with a single key;
3. the full depth, for the places at the borders of repeats and one copy of each stretch.

The first two passes send about one key in 200 bytes and run together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storefront.llm import blocks
from storefront.llm.text_arrays import SPANS, SpanHashes, Texts, covered, gather_runs, mix, per_document, spans_array

ANCHOR_BYTES = 32
#: Bytes of text whose suffixes are looked at one by one at a time.
PART_BYTES = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    grid = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    grid[: len(values)] = values
    grid = grid.reshape(-1, width)
    to_here = np.minimum.accumulate(grid, axis=1).ravel()
    from_here = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:n], to_here[width - 1 : width - 1 + n])


@dataclass
class Suffixes:
    """Suffixes of at least ``length`` bytes, in stretches of neighbours with one anchor."""

    hashes: SpanHashes
    begins: np.ndarray  # first suffix of each stretch
    sizes: np.ndarray  # suffixes in it
    anchors: np.ndarray
    stretches: np.ndarray  # hash of its text
    repeated_anchors: np.ndarray  # strings that occur more than once here

    @classmethod
    def of(cls, texts: Texts, length: int) -> Suffixes:
        parts, strings = [], [np.zeros(0, dtype=np.uint64)]
        for lo, hi in texts.blocks(PART_BYTES):
            *part, low = _stretches(texts.part(lo, hi), length)
            part[0] += texts.offsets[lo]
            parts.append(part)
            strings.append(low)
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, dtype=t) for t in (int, int, np.uint64, np.uint64)]
        low, counts = np.unique(np.concatenate(strings), return_counts=True)
        return cls(SpanHashes.of_bytes(texts.data), *columns, low[counts > 1])

    def keys(self) -> np.ndarray:
        return np.unique(np.concatenate([self.anchors, self.stretches]))


def _stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """(begins, sizes, anchors, hashes) of the stretches, and all strings that may be anchors."""
    size, n = min(ANCHOR_BYTES, length), len(texts.data)
    room = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(n)
    starts = np.flatnonzero(room >= length)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return starts, starts, none, none, none
    hashes, at = SpanHashes.of_bytes(texts.data), np.arange(n - size + 1)
    short = hashes(at, at + size)
    lowest = sliding_minimum(short, length - size + 1)[starts]
    first = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (np.diff(starts) > 1)))
    begins, sizes = starts[first], np.diff(np.append(first, len(starts)))
    stretches = hashes(begins, begins + sizes - 1 + length) ^ mix(np.array([1], dtype=np.uint64))
    return begins, sizes, lowest[first], stretches, short[short <= lowest.max()]


@dataclass
class Candidates:
    """Suffixes whose anchor recurs: which distinct strings they begin with, and what is known of these."""

    starts: np.ndarray
    which: np.ndarray
    distinct: np.ndarray
    repeated: np.ndarray
    silent: np.ndarray  # an earlier block speaks for the string

    @classmethod
    def of(cls, suffixes: Suffixes, length: int, answers: pa.Table, buckets: int) -> Candidates:
        keys = suffixes.keys()
        earlier, later = blocks.read_bits(answers, 0, keys, buckets)
        own = np.searchsorted(keys, suffixes.stretches)
        _, stretch, copies = np.unique(suffixes.stretches, return_inverse=True, return_counts=True)
        settled = earlier[own] | later[own] | (copies[stretch] > 1)
        anchor = np.searchsorted(keys, suffixes.anchors)
        open_ = earlier[anchor] | later[anchor] | np.isin(suffixes.anchors, suffixes.repeated_anchors)
        chosen = np.flatnonzero(open_ | settled)
        starts = gather_runs(suffixes.begins[chosen], suffixes.sizes[chosen])
        distinct, which, counts = np.unique(suffixes.hashes(starts, starts + length), return_inverse=True, return_counts=True)
        repeated, silent = counts > 1, np.zeros(len(distinct), dtype=bool)
        of = np.repeat(chosen, suffixes.sizes[chosen])
        repeated[which[settled[of]]] = True
        silent[which[earlier[own][of]]] = True
        return cls(starts, which, distinct, repeated, silent)


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4 << 20
) -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts elsewhere in the collection.

    Returns column ``row`` (the input row) with ``n_bytes``, ``n_removed``, ``removed`` (maximal
    runs of removed bytes) and ``kept``, the other bytes; a cut may fall inside a character.
    All copies go, the first one included; overlapping repeats within a text count, and no string
    crosses documents. Null texts count as empty. Strings are judged on the input.
    """
    placed, n = blocks.cut_by_id(docs, id_col, text_col, block_bytes)

    def parts(column: pa.Array) -> tuple[Texts, Suffixes]:
        texts = Texts.of(column)
        return texts, Suffixes.of(texts, length)

    def send_groups(table: pa.Table) -> pa.Table:
        _, suffixes = parts(blocks.in_order(table, text_col)[1])
        return blocks.send(table["block"][0].as_py(), 0, suffixes.keys(), n)

    def send_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, suffixes = parts(blocks.in_order(table, text_col)[1])
        found = Candidates.of(suffixes, length, answers, n)
        return blocks.send(table["block"][0].as_py(), 1, found.distinct[~found.silent], n)

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", SPANS), T.StructField("kept", T.BinaryType())]
    schema = T.StructType([T.StructField("row", docs.schema), *fields])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, column = blocks.in_order(table, text_col)
        texts, suffixes = parts(column)
        found = Candidates.of(suffixes, length, answers, n)
        asked = ~found.silent
        earlier, later = blocks.read_bits(answers, 1, found.distinct[asked], n)
        found.repeated[asked] |= earlier | later
        starts = found.starts[found.repeated[found.which]]
        gone = covered(len(texts.data), starts, starts + length)
        removed = per_document(gone, texts.offsets)
        sizes = np.diff(texts.offsets)
        offsets = np.append(0, np.cumsum(sizes - removed)).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone])]).cast(pa.binary())
        return pa.table([table["row"], pa.array(sizes), pa.array(removed), spans_array(gone, texts.offsets), kept], names=schema.names)

    by_block = placed.groupBy("block")
    groups = blocks.find_elsewhere(by_block.applyInArrow(send_groups, blocks.ANSWER))
    strings = blocks.find_elsewhere(by_block.cogroup(groups.groupBy("block")).applyInArrow(send_strings, blocks.ANSWER))
    return by_block.cogroup(groups.unionByName(strings).groupBy("block")).applyInArrow(remove, schema)
