"""Byte-level BPE encoding and decoding with a given rank file.

Texts are first split the way the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|white space

does, but without a regular expression. Each character gets a class that already says what
follows it; a class is a function from the state before the character to the state after it.
Such functions compose associatively, so a scan over blocks of characters finds every state,
and with it every border, in array steps. Equal slices are merged once and cached. Tokens
keep their byte offsets, which tell the decoder where each one's bytes go.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.characters import LETTER, NUMBER, OTHER, SPACE, classes, code_points
from storefront.llm.text_arrays import SpanHashes, Texts, gather_runs, list_array, map_texts

# What a slice may go on with after the characters read so far.
FRESH, LETTERS, NUMBERS, OTHERS, PREFIX, SPACES, ONE_MORE, TWO_MORE = range(8)
# Classes beyond letter, number and other: a blank or another white-space character just before
# a visible one, any other white space, and an apostrophe before a one- or two-letter ending.
BLANK_BEFORE, SPACE_BEFORE, SPACE_INSIDE, SHORT_ENDING, LONG_ENDING = range(3, 8)
#: Added to the class of a document's first character, which forgets the state before it.
FIRST = 8
#: Slices whose tokens a worker remembers.
CACHE_SLICES = 200_000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """(next state, whether a slice begins here) for a character of class ``kind``."""
    if kind >= FIRST:
        state, kind = FRESH, kind - FIRST
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state not in (OTHERS, PREFIX):
            return (ONE_MORE if kind == SHORT_ENDING else TWO_MORE), True
        kind = OTHER
    if kind <= OTHER:
        run = (LETTERS, NUMBERS, OTHERS)[kind]
        return run, state not in (run, PREFIX)
    if kind == SPACE_INSIDE:
        return SPACES, state != SPACES
    return (PREFIX if kind == BLANK_BEFORE else FRESH), True


_STEPS = [_step(state, kind) for kind in range(2 * FIRST) for state in range(8)]
_NEXT = np.array([s for s, _ in _STEPS], dtype=np.uint8)
_BEGINS = np.array([b for _, b in _STEPS], dtype=bool)


def _kinds(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    base = np.append(classes()[points], SPACE)
    after = base[1:].copy()  # the next character's class; a document's end is like white space
    ends = bounds[1:][bounds[1:] > 0] - 1
    after[ends] = SPACE
    kinds = base[:-1].copy()
    space = kinds == SPACE
    before = space & (after != SPACE)
    kinds[space] = SPACE_INSIDE
    kinds[before] = np.where(points[before] == 0x20, BLANK_BEFORE, SPACE_BEFORE)
    at = np.flatnonzero(points == ord("'"))
    left = bounds[np.searchsorted(bounds, at, side="right")] - at
    padded = np.append(points, [0, 0])
    one, two = np.where(left > 1, padded[at + 1], 0), np.where(left > 2, padded[at + 2], 0)
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[at[long]] = LONG_ENDING
    kinds[bounds[:-1][bounds[:-1] < bounds[1:]]] += FIRST
    return kinds


def slice_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the code points at which a slice begins."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    width = max(16, int(n**0.5) // 2)
    lanes = -(-n // width)
    grid = np.zeros(lanes * width, dtype=np.uint8)
    grid[:n] = _kinds(points, bounds)
    grid = np.ascontiguousarray(grid.reshape(lanes, width).T) * np.uint8(8)
    # what each lane of characters makes of any state before it
    change = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for kinds in grid:
        change = _NEXT[kinds[:, None] + change]
    # prefixes of lanes, composed in doubling steps
    step = 1
    while step < lanes:
        change[step:] = np.take_along_axis(change[step:], change[:-step], axis=1)
        step *= 2
    state = np.full(lanes, FRESH, dtype=np.uint8)
    state[1:] = change[:-1, FRESH]
    begins = np.empty((width, lanes), dtype=bool)
    for i, kinds in enumerate(grid):
        at = kinds + state
        begins[i], state = _BEGINS[at], _NEXT[at]
    return np.flatnonzero(begins.T.ravel()[:n])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(waiting)
    alive = bytearray(b"\1") * n
    while waiting:
        _, at, end = heapq.heappop(waiting)
        middle = ends[at]
        if not alive[at] or middle >= n or ends[middle] != end or middle >= end:
            continue
        ends[at], alive[middle] = end, 0
        if end < n:
            before[end] = at
            if (rank := ranks.get(piece[at : ends[end]])) is not None:
                heapq.heappush(waiting, (rank, at, ends[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(waiting, (rank, left, end))
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return out


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, blank, id on each line)."""
    try:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    except FileNotFoundError:
        lines = [row[0].encode() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Column ``row`` (the input row), token ``ids`` and ``ends``, each token's end in the text's bytes.

    Null and empty texts have no tokens. Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    cache: dict[int, list[int]] = {}

    def work(texts: Texts) -> list[pa.Array]:
        ranks = shared.value
        points, bounds, at = code_points(texts)
        starts = at[slice_starts(points, bounds)]
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        distinct, first, which = np.unique(SpanHashes.of_bytes(texts.data)(starts, ends), return_index=True, return_inverse=True)
        if len(cache) > CACHE_SLICES:
            cache.clear()
        data, pieces = texts.data.tobytes(), []
        for key, lo, hi in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            if (ids := cache.get(key)) is None:
                ids = cache[key] = merge(data[lo:hi], ranks)
            pieces.append(ids)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter((i for ids in pieces for i in ids), np.int32, int(sizes.sum()))
        counts = sizes[which]
        ids = flat[gather_runs((np.cumsum(sizes) - sizes)[which], counts)]
        token_ends = np.cumsum(_lengths(ranks)[ids])
        edges = np.append(0, np.cumsum(counts))[np.searchsorted(starts, texts.offsets)]
        per_text = np.diff(edges)
        token_ends -= np.repeat(texts.offsets[:-1], per_text)
        return [list_array(pa.array(ids), per_text), list_array(pa.array(token_ends.astype(np.int32)), per_text)]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("ends", T.ArrayType(T.IntegerType()))]
    return map_texts(docs, fields, work, text_col)


_TABLES: dict[int, tuple] = {}


def _table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, with each one's start and length."""
    if id(ranks) not in _TABLES:
        lengths = np.zeros(max(ranks.values(), default=0) + 1, dtype=np.int64)
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        for token, rank in tokens:
            lengths[rank] = len(token)
        data = np.frombuffer(b"".join(t for t, _ in tokens), dtype=np.uint8)
        _TABLES[id(ranks)] = (data, np.cumsum(lengths) - lengths, lengths, ranks)
    return _TABLES[id(ranks)][:3]


def _lengths(ranks: dict[bytes, int]) -> np.ndarray:
    return _table(ranks)[2]


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", ends_col: str = "ends") -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens, to the other columns (ids and ends are dropped).

    Null ids decode to no bytes. The name ``decoded`` replaces a column of that name.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in tokens.columns if c not in (ids_col, ends_col, "decoded")]
    schema = T.StructType([*[tokens.schema[c] for c in kept], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, _ = _table(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                columns = [part.column(i) for i in range(len(kept))]
                ids, ends = (c.fill_null([]) if c.null_count else c for c in (part.column(len(kept)), part.column(len(kept) + 1)))
                sizes = ids.value_lengths().to_numpy(zero_copy_only=False)
                values, ends = ids.flatten().to_numpy(), ends.flatten().to_numpy().astype(np.int64)
                first = np.cumsum(sizes) - sizes
                lengths = np.diff(ends, prepend=0)
                begins = first[sizes > 0]
                lengths[begins] = ends[begins]
                out = data[gather_runs(starts[values], lengths)]
                bounds = np.append(0, np.cumsum(lengths))[np.append(first, len(values))]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*columns, decoded], names=[f.name for f in schema])

    return tokens.select(*[F.col(f"`{c}`") for c in [*kept, ids_col, ends_col]]).mapInArrow(run, schema)
