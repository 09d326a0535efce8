"""Remove lines that repeat earlier lines of the collection, also in slightly different form.

Lines are normalised (lower case, digits alike, no punctuation); equal ones are copies whatever
their length. For similar ones, each line's set of 7-byte strings is sketched by least hashes, and
lines that agree in one of 20 triples of them share a bucket. Lines of one bucket with enough equal
hashes are candidates, and chains of candidates make clusters, whose texts come together in one task. There
edit distance decides which candidates are linked, and one line of each connected group stays. A line is
not compared again with those that it is linked with already, so a large group of copies is no burden.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from storefront.llm.linked_groups import LINKS, Linked, Near, connected_groups, deal, link_runs, run_bounds, whole_runs
from storefront.llm.text_arrays import BLOCK_BYTES, Texts, gather_runs, list_array, mix
from storefront.runtime import ensure_checkpoint_dir

#: Bytes of the strings that a line's sketch is made of.
GRAM = 7
#: Triples of registers. Of lines that are 80 to 85% alike, nine in ten agree in one of them, and nearly all
#: that are 90% alike; single letters changed all over a line lower that.
BANDS = 20
#: Lines of a bucket whose pairs become rows. A larger one is a crowd, whose lines come to a task to be compared there.
ALL_PAIRS = 64
#: Bytes of a crowd's sketches, or of a cluster's lines and their hashes, in one piece. Each two pieces of a larger one are compared in a task of their own.
TASK_BYTES = 4 << 20
#: Rows of buckets that one numpy step works on, unless a single bucket holds more.
SLICE_ROWS = 1 << 18
#: Rows of buckets that are packed together.
PACK_ROWS = 1 << 18
#: Bits of the filter that tells which lines to compare. A fuller filter lets more lines pass, never fewer.
FILTER_BITS = 1 << 26
#: Documents whose texts are Python strings at a time.
CUT_ROWS = 500
_BITMAP_BITS = 32768  # of each row that bitmap_construct_agg makes

#: Least hashes kept of each line: three for each band's bucket, and one more to compare.
SLOTS = 4 * BANDS
#: Bits of a bucket's rows below its number, and those of them that the line's size class takes.
LOW_BITS, SIZE_BITS = 20, 10
#: Sizes of one class differ by less than one in fifty.
SIZE_STEP = 1.02
#: Bytes of text whose hashes are made at a time: few enough to stay in a processor's cache.
HASH_BYTES = BLOCK_BYTES // 2
#: Share of equal least hashes below which lines count as different. Lines that are 80% alike with whole words
#: changed have more than a quarter, unrelated ones less than a tenth.
LEAST_EQUAL = 1 / 6
#: Share above which most lines are linked. Such pairs are compared first, which spares most of the others.
LIKELY_EQUAL = 0.6
#: Kinds of letters that are counted to tell lines apart before their edit distance is taken.
LETTERS = 64
#: Characters after which an edit distance is given up if it can't stay within its limit.
LOOK_EVERY = 64
#: Pairs whose edit distances are taken together, and the most cells of a table made for them.
TOGETHER, TOGETHER_CELLS = 1024, 1 << 21
#: Fewer lines are compared one by one.
FEW = 64
#: Words within which a walk along two lines looks for the next place where they agree.
LOOK_AHEAD = 8

#: Where an empty slot borrows its hash: each row lists all slots in its own order.
_LENDERS = np.argsort(mix(np.arange(SLOTS * SLOTS, dtype=np.uint64)).reshape(SLOTS, SLOTS), axis=1)

_NORMAL = np.full(256, 0x20, dtype=np.uint8)
_NORMAL[0x80:] = np.arange(0x80, 256)
_NORMAL[ord("A") : ord("Z") + 1] = _NORMAL[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_NORMAL[ord("0") : ord("9") + 1] = ord("0")
_NORMAL = _NORMAL.tobytes()


class Lines:
    """Lines of some texts in normal form, each with its text and its number there.

    Line i is bytes ``starts[i]:ends[i]`` of ``data``: lower case, digits alike, and one blank for
    whatever stands between words.
    """

    def __init__(self, texts: Texts):
        data = np.frombuffer(texts.data.tobytes().translate(_NORMAL), dtype=np.uint8)
        breaks = np.flatnonzero(texts.data == 0x0A) + 1
        blank = data == 0x20
        idle = np.append(True, blank[:-1]) if len(data) else blank.copy()
        idle[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
        idle &= blank  # blanks after blanks or at a text's start
        borders = np.sort(np.concatenate([texts.offsets[:-1], breaks, [len(data)]]))
        self.data = data[~idle]
        borders = borders - np.searchsorted(np.flatnonzero(idle), borders)
        self.starts, self.ends = borders[:-1], borders[1:]
        ended = self.ends > self.starts
        ended[ended] = self.data[self.ends[ended] - 1] == 0x20
        self.ends = self.ends - ended
        # a line break at the end of a text begins its last, empty line, not one of the next text
        counts = np.diff(np.searchsorted(breaks, texts.offsets, side="right")) + 1
        self.owner = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        view = memoryview(self.data)
        hashes = (xxh3_64_intdigest(view[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist(), strict=True))
        self.contents = np.fromiter(hashes, np.uint64, len(self.starts)).view(np.int64)

    def sizes(self) -> np.ndarray:
        """Characters of each line."""
        inner = np.flatnonzero((self.data & 0xC0) == 0x80)  # all bytes of a character but its first
        return self.ends - self.starts - (np.searchsorted(inner, self.ends) - np.searchsorted(inner, self.starts))

    def distinct_texts(self, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, Texts]:
        """(content, size, text) of the distinct lines for which ``wanted(contents, sizes)`` holds."""
        sizes = self.sizes()
        use = np.zeros(len(sizes), dtype=bool)
        use[np.unique(self.contents, return_index=True)[1]] = True
        use &= wanted(self.contents, sizes) & (sizes > 0)
        edges = np.column_stack([self.starts, self.ends]).ravel()
        inside = np.repeat(np.column_stack([np.zeros_like(use), use]).ravel(), np.diff(edges, prepend=0))
        lengths = (self.ends - self.starts)[use]
        return self.contents[use], sizes[use], Texts(self.data[: len(inside)][inside], np.append(0, np.cumsum(lengths)))


def _contents(docs: DataFrame) -> DataFrame:
    """(id, text_key, contents): one hash for each line of each document, null for lines without a word."""
    schema = T.StructType([docs.schema["id"], docs.schema["text_key"], *T.StructType.fromDDL("contents array<bigint>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch.column(2))
            for lo, hi in texts.blocks():
                lines = Lines(texts.part(lo, hi))
                values = list_array(pa.array(lines.contents, mask=lines.ends == lines.starts), np.bincount(lines.owner, minlength=hi - lo))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(lo, hi - lo) for i in (0, 1)), values], names=schema.names)

    return docs.mapInArrow(run, schema)


def least_hashes(texts: Texts) -> np.ndarray:
    """The least hash in each of ``SLOTS`` parts of a text's strings of ``GRAM`` bytes, a row for each text."""
    padded = np.append(texts.data, np.zeros(8, dtype=np.uint8))
    eight = np.ndarray(len(texts.data), dtype="<u8", buffer=padded, strides=(1,))  # the bytes from each place on, as a number
    keys = eight << np.uint64(64 - 8 * GRAM)
    for _ in range(2):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    none = np.uint64(2**64 - 1)
    short = np.minimum(np.diff(texts.offsets), GRAM - 1)
    keys[gather_runs(texts.offsets[1:] - short, short)] = none  # strings that would reach into the next text
    slot = ((keys >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
    slot += np.repeat(np.arange(len(texts)) * SLOTS, np.diff(texts.offsets))
    least = np.full(len(texts) * SLOTS, none)
    np.minimum.at(least, slot, keys)
    full = least.reshape(-1, SLOTS)
    least = full.copy()
    rows, columns = np.nonzero(full == none)
    for step in range(SLOTS):
        if not len(rows):
            break
        lent = least[rows, _LENDERS[columns, step]]
        full[rows, columns] = lent
        rows, columns = rows[lent == none], columns[lent == none]
    return full


def band_buckets(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each band of some texts' least hashes, a row for each text."""
    hashes = hashes.reshape(-1, BANDS, 4)
    mixed = np.arange(BANDS, dtype=np.uint64)
    for i in range(3):
        mixed = mix(mixed ^ hashes[:, :, i])
    return mixed >> np.uint64(LOW_BITS)


def line_buckets(texts: Texts, sizes: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` numbers for each text: the bucket, then the size class in the ``LOW_BITS``."""
    size = np.minimum(np.log(np.maximum(sizes, 1)) / np.log(SIZE_STEP), (1 << SIZE_BITS) - 1).astype(np.uint64)
    return band_buckets(least_hashes(texts)) << np.uint64(LOW_BITS) | size[:, None]


def meetings(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of rows that share a bucket of up to ``ALL_PAIRS`` rows, as two arrays of their numbers, and all rows of larger ones.

    ``place`` is sorted.
    """
    bounds = run_bounds(place >> np.uint64(LOW_BITS)) if len(place) else np.zeros(1, dtype=np.int64)
    sizes = np.diff(bounds)
    first, size = np.repeat(bounds[:-1], sizes), np.repeat(sizes, sizes)
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    met = np.flatnonzero(size <= ALL_PAIRS)
    for step in range(1, ALL_PAIRS):
        met = met[met - step >= first[met]]
        left.append(met)
        right.append(met - step)
    return np.concatenate(left), np.concatenate(right), np.flatnonzero(size > ALL_PAIRS)


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of 64-bit values, each as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(values)])


def _buckets(docs: DataFrame, min_chars: int, slices: int) -> DataFrame:
    """(slice, places, nodes) of all lines of at least ``min_chars`` characters, the rows of each slice together.

    A slice is a range of buckets; places come from :func:`line_buckets`, as binary values.
    """
    borders = (np.arange(1, slices, dtype=object) * 2**64 // slices >> LOW_BITS << LOW_BITS).astype(np.uint64)

    def pack(places: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        place, node = np.concatenate(places), np.concatenate(nodes)
        order = np.argsort(place)
        place, node = place[order], node[order]
        bounds = np.concatenate([[0], np.searchsorted(place, borders), [len(place)]])
        columns = [pa.array(np.arange(slices, dtype=np.int32)), _binaries(place, bounds), _binaries(node, bounds)]
        return pa.RecordBatch.from_arrays(columns, names=["slice", "places", "nodes"]).filter(pa.array(np.diff(bounds) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, nodes = [], []
        for batch in batches:
            texts = Texts.of(batch.column(0))
            for lo, hi in texts.blocks(HASH_BYTES):
                contents, sizes, text = Lines(texts.part(lo, hi)).distinct_texts(lambda _, sizes: sizes >= max(min_chars, GRAM))
                places.append(line_buckets(text, sizes).ravel())
                nodes.append(np.repeat(contents, BANDS))
                if sum(map(len, places)) >= PACK_ROWS:
                    yield pack(places, nodes)
                    places, nodes = [], []
        if places:
            yield pack(places, nodes)

    return docs.select("text").mapInArrow(run, "slice int, places binary, nodes binary")


def _pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of lines that meet in a bucket, unless their size classes alone make them too different.

    The lines of each bucket of more than ``ALL_PAIRS`` come too, with ``crowd`` set and the bucket as their group.
    """
    apart = int(np.log(100 / max(percent, 1)) / np.log(SIZE_STEP)) + 1
    last = (1 << SIZE_BITS) - 1  # holds all larger sizes

    def meet(place: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((node, place))
        place, node = place[order], node[order]
        new = np.append(True, (place[1:] != place[:-1]) | (node[1:] != node[:-1]))  # the same line in several packs
        place, node = place[new], node[new]
        left, right, crowd = meetings(place)
        size = (place & np.uint64(last)).astype(np.int64)
        least, most = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        use = (most - least <= apart) | (most == last)
        left, right = node[left[use]], node[right[use]]
        nodes = np.concatenate([np.maximum(left, right), node[crowd]])
        groups = np.concatenate([np.minimum(left, right), (place[crowd] >> np.uint64(LOW_BITS)).view(np.int64)])
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(groups), pa.array(np.arange(len(nodes)) >= len(left))], names=["node", "group", "crowd"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            bounds = run_bounds(table["slice"].to_numpy()).tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                packs = (b"".join(table[c].slice(a, b - a).to_pylist()) for c in ("places", "nodes"))
                yield meet(*(np.frombuffer(pack, dtype=kind) for pack, kind in zip(packs, (np.uint64, np.int64), strict=True)))

    return run


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Insertions, deletions and replacements that turn a into b.

    Beyond ``limit`` the result is some number above it.
    """
    same = _common(a, b)
    a, b = a[same:], b[same:]
    same = _common(a[::-1], b[::-1])
    return edits_from(a[: len(a) - same])(b[: len(b) - same], limit)


def edits_from(a: str) -> Callable[[str, int | None], int]:
    """The edit distance of a to any line, with its limit (Myers' bit vectors)."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) >> 1

    def edits(b: str, limit: int | None = None) -> int:
        if not a or not b:
            return len(a) + len(b)
        most = len(a) + len(b) if limit is None else limit
        up, down, distance = every, 0, len(a)
        for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
            match = places.get(c, 0)
            vertical = match | down
            horizontal = (((match & up) + up) ^ up) | match
            more, less = down | every & ~(horizontal | up), up & horizontal
            distance += bool(more & last) - bool(less & last)
            if distance - left > most:
                return distance - left
            more, less = more << 1 | 1, less << 1
            up, down = (less | ~(vertical | more)) & every, more & vertical & every
            if limit is not None and left and left % LOOK_EVERY == 0:
                least = _least_total(up, down, len(a), len(b) - left, left)
                if least > most:
                    return least
        return distance

    return edits


def _least_total(up: int, down: int, size: int, done: int, left: int) -> int:
    """The least that a distance can still become, from the steps between the distances of all beginnings of a line of ``size``.

    Wherever the ``done`` characters of the other line end in it, what is left of both differs in length at least.
    """
    bits = lambda x: np.unpackbits(np.frombuffer(x.to_bytes(size // 8 + 1, "little"), dtype=np.uint8), count=size, bitorder="little").view(np.int8)
    totals = np.cumsum(bits(up) - bits(down), dtype=np.int64) + np.abs(np.arange(size - 1 - left, -1 - left, -1))
    return done + min(int(totals.min()), abs(size - left))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def most_edits(a: str, b: str, limit: int | None = None) -> int:
    """No less than the edit distance: a walk along both lines' words that goes on at the next equal ones.

    It ends early beyond ``limit``.
    """
    x, y = a.split(" "), b.split(" ")
    i = j = total = 0
    while i < len(x) and j < len(y):
        if x[i] == y[j]:
            i, j = i + 1, j + 1
            continue
        steps = ((k, n - k) for n in range(1, LOOK_AHEAD) for k in range(n + 1) if i + k < len(x) and j + n - k < len(y))
        over, under = next(((k, m) for k, m in steps if x[i + k] == y[j + m]), (1, 1))
        total += max(sum(map(len, x[i : i + over])) + over, sum(map(len, y[j : j + under])) + under)
        i, j = i + over, j + under
        if limit is not None and total > limit:
            return total
    return total + max(sum(map(len, x[i:])) + len(x) - i, sum(map(len, y[j:])) + len(y) - j)


@dataclass
class Characters:
    """Some lines' characters as numbers below ``kinds``, one line after another."""

    lines: list[str]
    codes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    kinds: int

    @classmethod
    def of(cls, lines: list[str]) -> Characters:
        points = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
        used = np.zeros(0x110000, dtype=bool)
        used[points] = True
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        return cls(lines, (np.cumsum(used) - 1)[points], np.cumsum(sizes) - sizes, sizes, int(used.sum()))

    def within(self, left: np.ndarray, right: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Which pairs of lines are at most their limit of edits apart."""
        long, wide = self.sizes[left], self.sizes[right]
        hit = abs(wide - long) <= limits
        order = np.flatnonzero(hit & (wide > 0) & (long > 0))
        words = -(-long // 64)
        order = order[np.lexsort((wide[order], words[order]))]
        bounds = run_bounds(words[order]).tolist() if len(order) else [0]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a < FEW:
                for k in order[a:b].tolist():
                    pair = self.lines[left[k]], self.lines[right[k]], int(limits[k])
                    hit[k] = most_edits(*pair) <= pair[2] or edit_distance(*pair) <= pair[2]
                continue
            step = 1 + min(TOGETHER, TOGETHER_CELLS // int(wide[order[b - 1]]), TOGETHER_CELLS // int(words[order[a]] * self.kinds))
            for lo in range(a, b, step):
                part = order[lo : min(lo + step, b)]
                hit[part] = self._within(left[part], right[part], limits[part])
        return hit

    def _within(self, left: np.ndarray, right: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The same for left lines of as many words of 64 characters, and right ones in order of their length.

        Myers' bit vectors, for all pairs at once. Each word is one character behind the one above it, so that
        all take a step together. Words that no path within the limits can cross are left out.
        """
        long, sizes = self.sizes[left], self.sizes[right]
        hit = np.zeros(len(left), dtype=bool)
        words, one = -(-int(long[0]) // 64), np.uint64(1)
        lines, line = np.unique(left, return_inverse=True)
        at = gather_runs(np.zeros_like(lines), self.sizes[lines])
        codes = self.codes[gather_runs(self.offsets[lines], self.sizes[lines])]
        places = np.zeros(len(lines) * words * self.kinds, dtype=np.uint64)
        np.bitwise_or.at(places, (np.repeat(np.arange(len(lines)), self.sizes[lines]) * words + at // 64) * self.kinds + codes, one << (at % 64).astype(np.uint64))
        rows = np.minimum(64, long - 64 * np.arange(words)[:, None])
        last = (rows - 1).astype(np.uint64)
        table = (np.arange(words) * self.kinds)[:, None]
        text = self.codes[np.minimum(self.offsets[right] + np.arange(sizes[-1] + words)[:, None], len(self.codes) - 1)] + line * (words * self.kinds)
        above, below = min(int((long - sizes - limits).min()) // 2, 0), max(-(int((sizes - long - limits).min()) // 2), 0)
        up, down = np.full((words, len(left)), ~np.uint64(0)), np.zeros((words, len(left)), dtype=np.uint64)
        more, less = np.ones((words + 1, len(left)), dtype=np.uint64), np.zeros((words + 1, len(left)), dtype=np.uint64)
        total = np.zeros((words, len(left)), dtype=np.int64)
        total[0] = rows[0]
        which, low, high, before = np.arange(len(left)), 0, 1, 0
        for step in range(int(sizes[-1]) + words - 1):
            while high < words and step >= max(0, 64 * high - below) + high:
                total[high] = total[high - 1] - more[high].view(np.int64) + less[high].view(np.int64) + rows[high]
                high += 1
            while low < words - 1 and step > 64 * low + 64 - above + low:
                low += 1
            if low and low == before:
                more[low], less[low] = 1, 0
            before = low
            now = slice(low, high)
            match = places.take(text[step - high + 1 : step - low + 1][::-1] + table[now])
            rise, fall, plus, minus = up[now], down[now], more[now], less[now]
            vertical = match | fall
            match |= minus
            horizontal = (((match & rise) + rise) ^ rise) | match
            grow, shrink = fall | ~(horizontal | rise), rise & horizontal
            out, back = grow >> last[now] & one, shrink >> last[now] & one
            grow, shrink = grow << one | plus, shrink << one | minus
            up[now], down[now] = shrink | ~(vertical | grow), grow & vertical
            more[low + 1 : high + 1], less[low + 1 : high + 1] = out, back
            total[now] += (out - back).view(np.int64)
            size = step - words + 2
            if size >= sizes[0]:
                ended = slice(*np.searchsorted(sizes, [size, size + 1]))
                hit[which[ended]] = total[-1, ended] <= limits[ended]
            if step % LOOK_EVERY == LOOK_EVERY - 1:
                least = (total[now] - np.bitwise_count(up[now])).min(axis=0) - 1
                open_ = ((least if high == words else np.minimum(least, 64 * high)) <= limits) & (sizes > size)
                if not open_.any():
                    break
                if open_.mean() < 0.8:
                    which, sizes, limits, text = which[open_], sizes[open_], limits[open_], text[:, open_]
                    up, down, more, less, total = (x[:, open_] for x in (up, down, more, less, total))
                    rows, last = rows[:, open_], last[:, open_]
        return hit


def _strings(texts: Texts) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(texts.offsets.astype(np.int64)), pa.py_buffer(texts.data)]).cast(pa.binary())


def _sketches(texts: Texts) -> pa.Array:
    """One byte of each of a text's least hashes."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(SLOTS), len(texts), [None, pa.py_buffer(least_hashes(texts).astype(np.uint8))]).cast(pa.binary())


def _stacked(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each value that :func:`_sketches` made."""
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint8).reshape(-1, SLOTS)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with their sketches, those with enough equal hashes."""
    for batch in batches:
        close = (_stacked(batch.column(2)) == _stacked(batch.column(3))).mean(axis=1) >= LEAST_EQUAL
        yield batch.select([0, 1]).filter(pa.array(close))


def _crowd_links(crowds: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that join all lines of one crowd that pairs with enough equal hashes connect; ``crowds`` has columns node and group, the crowd."""
    tasks = deal(crowds.withColumn("weight", F.lit(SLOTS)), TASK_BYTES).select("node", "task")

    def prepare(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        own = _stacked(table["value"])
        return lambda i, others: (own[others] == own[i]).mean(axis=1) >= LEAST_EQUAL

    return link_runs(tasks.join(sketches, "node"), "task", prepare)


def similar_links(clusters: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between lines of one cluster that share a bucket, have enough equal hashes and an edit similarity of ``percent``.

    Lines that are linked through others already are not compared.
    """
    members = clusters.join(texts, "node").checkpoint()
    tasks = deal(members.select("node", "group", (F.length("value") + 4 * SLOTS).alias("weight")), TASK_BYTES).select("node", "task")

    def prepare(table: pa.Table) -> tuple[Near, Near, Linked]:
        texts = Texts.of(table["value"].combine_chunks())
        lines = table["value"].cast(pa.string()).to_pylist()
        hashes = least_hashes(texts)
        buckets, sketches = band_buckets(hashes), hashes.astype(np.uint8)
        characters = Characters.of(lines)
        sizes = characters.sizes
        letters = np.bincount(np.repeat(np.arange(len(lines)) * LETTERS, sizes) + characters.codes % LETTERS, minlength=len(lines) * LETTERS).reshape(-1, LETTERS)
        most = lambda i, others: (100 - percent) * np.maximum(sizes[others], sizes[i]) // 100

        def possible(i: int, others: np.ndarray, least: float, below: float) -> np.ndarray:
            hit = abs(sizes[others] - sizes[i]) <= most(i, others)
            equal = (sketches[others[hit]] == sketches[i]).mean(axis=1)
            hit[hit] = (equal >= least) & (equal < below)
            hit[hit] = (buckets[others[hit]] == buckets[i]).any(axis=1)
            more = letters[others[hit]] - letters[i]
            hit[hit] = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) <= most(i, others[hit])  # each edit adds and drops one letter at most
            return hit

        linked = lambda left, right: characters.within(left, right, most(left, right))
        return partial(possible, least=LIKELY_EQUAL, below=2), partial(possible, least=LEAST_EQUAL, below=LIKELY_EQUAL), linked

    return link_runs(tasks.join(members.select("node", "value"), "node"), "task", prepare)


def _filter_place(content: Column) -> Column:
    return F.pmod(content, F.lit(FILTER_BITS))


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """(node, group, own, other): pairs of contents with the values of both."""
    own = pairs.join(values.withColumnRenamed("value", "own"), "node")
    return own.join(values.select(F.col("node").alias("group"), F.col("value").alias("other")), "group").select("node", "group", "own", "other")


def _values(docs: DataFrame, contents: DataFrame, value: Callable[[Texts], pa.Array]) -> DataFrame:
    """(node, value) of each of the given contents, and of some others; a binary made of the line's normal form."""
    place = _filter_place(F.col("node"))
    rows = contents.groupBy(F.bitmap_bucket_number(place + 1).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).toArrow()
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), dtype=np.uint8)
    for n, row in zip(rows["n"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        bits[n - 1] = np.frombuffer(row, dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def wanted(contents: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        at = contents % FILTER_BITS
        return (shared.value[at >> 3] >> (at & 7) & 1).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch.column(0))
            for lo, hi in texts.blocks(HASH_BYTES):
                contents, _, text = Lines(texts.part(lo, hi)).distinct_texts(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(contents), value(text)], names=["node", "value"])

    return docs.select("text").mapInArrow(run, "node bigint, value binary").groupBy("node").agg(F.min("value").alias("value"))


def _linked_contents(docs: DataFrame, lines: int, min_chars: int, percent: int) -> DataFrame:
    """(node, group) of all contents that are linked with a different one; ``lines`` is the number of lines."""
    buckets = _buckets(docs, min_chars, 1 + lines * BANDS // SLICE_ROWS)
    met = buckets.repartition("slice").sortWithinPartitions("slice").mapInArrow(_pairs(percent), f"{LINKS}, crowd boolean")
    met = met.distinct().checkpoint()
    pairs, crowds = (met.where(kind).select("node", "group") for kind in ("not crowd", "crowd"))
    contents = met.select(F.explode(F.when(F.col("crowd"), F.array("node")).otherwise(F.array("node", "group"))).alias("node"))
    sketches = _values(docs, contents, _sketches)
    close = _with_both(pairs, sketches).mapInArrow(_close, LINKS)
    clusters = connected_groups(close.unionByName(_crowd_links(crowds, sketches)))
    return connected_groups(similar_links(clusters, _values(docs, clusters, _strings), percent))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each line that repeats an earlier line, exactly or with an edit similarity of ``percent``.

    Earlier means a smaller id, then a smaller line number; rows without id come last. Lines are
    compared in normal form. Those of fewer than ``min_chars`` characters are removed as exact copies
    only, and those without a word always stay. Returns column ``row`` (the input
    row) with ``n_lines``, ``n_removed`` and ``kept_text``. A null text has no lines and stays null.
    Rows that share id and text count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_key", "line")
    documents = _contents(keyed).checkpoint()
    total = documents.agg(F.sum(F.size("contents"))).first()[0] or 0
    lines = documents.select("id", "text_key", F.posexplode("contents").alias("line", "content")).dropna(subset=["content"])
    contents = lines.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    groups = _linked_contents(keyed, total, min_chars, percent).withColumnRenamed("node", "content")
    named = contents.join(groups, "content", "left").withColumn("group", F.coalesce("group", "content"))
    repeated = named.groupBy("group").agg(F.min("place").alias("first"), F.sum("n").alias("n")).where("n > 1").drop("n")
    first = named.select("content", "group").join(repeated, "group").select("content", "first")
    dropped = lines.join(first, "content").where(place != F.col("first")).groupBy("id", "text_key").agg(F.collect_set("line").alias("dropped"))

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("own_id"), F.xxhash64(text).alias("own_key"))
    met = whole.join(dropped, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left").select("row", "dropped")
    schema = T.StructType([met.schema["row"], *T.StructType.fromDDL("n_lines bigint, n_removed bigint, kept_text string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(lo, CUT_ROWS) for batch in batches for lo in range(0, batch.num_rows, CUT_ROWS)):
            counts, removed, kept = [], [], []
            for text, gone in zip(part.column(0).field(text_col).to_pylist(), part.column(1).to_pylist(), strict=True):
                counts.append(0 if text is None else text.count("\n") + 1)
                removed.append(len(gone or ()))
                if gone:
                    gone = set(gone)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                kept.append(text)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=schema.names)

    return met.mapInArrow(cut, schema)
