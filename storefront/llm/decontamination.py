"""Find and remove training documents that repeat passages of benchmark items.

Every block of documents is a shard with its own suffix array over words, and every suffix
of every benchmark item is looked up in it by binary search, to the depth of one window. Only
suffixes whose first words all occur in the benchmark can match, so only these are sorted. The
benchmark is the small side: it is indexed in blocks of bounded size, each broadcast on its own,
and the documents pass all blocks in one stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.text_arrays import ASCII_LOWER, SPANS, SpanHashes, Texts, covered, gather_runs, map_texts, per_document, spans_array

#: Everything but ASCII digits, lower-case letters and non-ASCII bytes parts words.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[ord("0") : ord("9") + 1] = False
SEPARATORS[ord("a") : ord("z") + 1] = False
SEPARATORS[0x80:] = False

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", SPANS),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def _words(texts: Texts):
    lowered = Texts(ASCII_LOWER[texts.data], texts.offsets)
    words = lowered.words(SEPARATORS)
    return words, SpanHashes.of_bytes(lowered.data)(words.starts, words.ends)


@dataclass
class PassageIndex:
    """The distinct windows of a block of benchmark items, as keys that sort like their words."""

    vocabulary: np.ndarray  # sorted word hashes; a word's rank + 1 is its number
    window: int
    lengths: np.ndarray  # words of each distinct window
    low: np.ndarray  # its key, padded with the lowest and the highest word numbers
    high: np.ndarray
    owners: np.ndarray  # items of window i: owners[owner_bounds[i]:owner_bounds[i + 1]]
    owner_bounds: np.ndarray
    items: list[str | None]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the benchmark's vocabulary; 0 for words outside it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(">u4")


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int, pad: int) -> np.ndarray:
    """Big-endian keys of the ``window`` word numbers from each start, ``pad`` past its length."""
    steps = np.arange(window)
    at = np.minimum(starts[:, None] + steps, max(len(numbers) - 1, 0))
    keys = np.where(steps < lengths[:, None], numbers[at], np.uint32(pad)).astype(">u4")
    return np.ascontiguousarray(keys).view(f"S{4 * window}").ravel()


def index_items(items: list[tuple[str | None, str | None]], window: int) -> PassageIndex | None:
    """Index (item id, text) rows; None if no item has a word."""
    words, hashes = _words(Texts.of(pa.array([text for _, text in items], pa.string())))
    if not len(words):
        return None
    index = PassageIndex(np.unique(hashes), window, *[np.zeros(0)] * 5, [i for i, _ in items])
    numbers = index.numbers(hashes)
    # an item shorter than the window is a single window; in longer ones each starts with enough words left
    size = np.repeat(words.per_document, words.per_document)
    first = np.arange(len(words)) == np.repeat(words.bounds[:-1], words.per_document)
    starts = np.flatnonzero((words.left() >= window) | ((size < window) & first))
    lengths = np.minimum(words.left()[starts], window)
    low = _keys(numbers, starts, lengths, window, 0)
    index.low, firsts, group = np.unique(low, return_index=True, return_inverse=True)
    index.lengths = lengths[firsts]
    index.high = _keys(numbers, starts[firsts], index.lengths, window, 0xFFFFFFFF)
    pairs = np.unique(np.stack([group.ravel(), words.documents()[starts]], axis=1), axis=0)
    index.owners = pairs[:, 1]
    index.owner_bounds = np.searchsorted(pairs[:, 0], np.arange(len(index.low) + 1))
    return index


def search(texts: Texts, index: PassageIndex):
    """Words of the texts, and for every match its window and its first word, via a suffix array."""
    words, hashes = _words(texts)
    none = np.zeros(0, dtype=np.int64)
    if not len(words):
        return words, none, none
    numbers = index.numbers(hashes)
    # words from here to the next one that the benchmark lacks, or to the document's end
    stops = np.append(np.flatnonzero(numbers == 0), len(words))
    known = stops[np.searchsorted(stops, np.arange(len(words)))] - np.arange(len(words))
    reach = np.minimum(np.minimum(known, words.left()), index.window)
    starts = np.flatnonzero(reach >= index.lengths.min())
    if not len(starts):
        return words, none, none
    keys = _keys(numbers, starts, reach[starts], index.window, 0)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = starts[order], keys[order]
    lo = np.searchsorted(keys, index.low, side="left")
    found = np.maximum(np.searchsorted(keys, index.high, side="right") - lo, 0)
    return words, np.repeat(np.arange(len(found)), found), suffixes[gather_runs(lo, found)]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, max_bytes: int) -> Iterator[list]:
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= max_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Returns column ``row`` (the input row) with ``n_words``, ``n_hit`` (words inside a match),
    ``spans`` (maximal runs of such words) and ``items`` (ids of the matched items, sorted).
    A document without text has no words and no match; an item without words matches nothing,
    and matches of an item without id count but name no item.
    ``block_bytes`` bounds the benchmark text indexed and broadcast at a time.
    """
    spark = docs.sparkSession
    result = None
    for block in _blocks(benchmark, item_id_col, item_text_col, block_bytes):
        index = index_items(block, window)
        if index is not None:
            shared = spark.sparkContext.broadcast(index)
            result = _match(docs if result is None else result, shared, text_col, result is not None)
    return _match(docs, None, text_col, False) if result is None else result


def _match(docs: DataFrame, shared, text_col: str, again: bool) -> DataFrame:
    def work(texts: Texts) -> list[pa.Array]:
        if shared is None:
            words, windows, starts = _words(texts)[0], np.zeros(0, np.int64), np.zeros(0, np.int64)
            lengths, items = starts, []
        else:
            index = shared.value
            words, windows, starts = search(texts, index)
            lengths = index.lengths[windows]
            document = np.searchsorted(words.bounds, starts, side="right") - 1
            hits = np.unique(np.stack([document, windows], axis=1), axis=0)
            counts = np.diff(index.owner_bounds)[hits[:, 1]]
            owners = index.owners[gather_runs(index.owner_bounds[hits[:, 1]], counts)]
            items = np.unique(np.stack([np.repeat(hits[:, 0], counts), owners], axis=1), axis=0)
        hit = covered(len(words), starts, starts + lengths)
        names = [[] for _ in range(len(texts))]
        for d, i in items:
            if index.items[i] is not None:
                names[d].append(index.items[i])
        return [
            pa.array(words.per_document),
            pa.array(per_document(hit, words.bounds)),
            spans_array(hit, words.bounds),
            pa.array([sorted(set(x)) for x in names], pa.list_(pa.string())),
        ]

    if not again:
        return map_texts(docs, FIELDS, work, text_col)
    before = docs.select("row.*", F.struct("spans", "items").alias("_before"))
    return _merged(map_texts(before, FIELDS, work, text_col))


def _merged(found: DataFrame) -> DataFrame:
    """Join what two blocks of the benchmark found in each document."""
    position = lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    hit = F.array_sort(F.array_distinct(F.flatten(F.transform(F.concat("row._before.spans", "spans"), position))))
    runs = F.aggregate(
        hit,
        F.expr("cast(array() as array<struct<start:bigint,length:bigint>>)"),
        lambda done, at: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["start"] + F.element_at(done, -1)["length"] == at),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), (F.element_at(done, -1)["length"] + 1).alias("length"))),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(at.alias("start"), F.lit(1).cast("bigint").alias("length"))))),
    )
    return found.select(
        F.col("row").dropFields("_before").alias("row"),
        "n_words",
        F.size(hit).cast("bigint").alias("n_hit"),
        runs.alias("spans"),
        F.array_sort(F.array_union("row._before.items", "items")).alias("items"),
    )
