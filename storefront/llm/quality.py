"""Quality rules: counts that describe a text, and an isolation forest over them.

Plain rules reject what is plainly bad. For the rest, a forest of random splits isolates
unusual documents: the fewer splits part a document from the others, the more it stands out.
The forest is fitted on a bounded sample, its threshold on the scores of all labelled documents.
The forest is small and broadcast, and one pass over the documents then counts, scores and decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.text_arrays import SpanHashes, Texts, covered, map_texts, mix, per_document

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rates that the forest splits on; none depends on a text's length as such.
#: Digits and repeated lines are left out: identifiers and boilerplate mark many good texts.
RATES = ["symbols_per_word", "repeated_words", "upper_case", "punctuation", "mean_word_length"]

#: Thresholds are multiples of one part in so many, which bounds the table of labelled scores.
SCORE_STEPS = 1 << 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?'\"()-")] = True


def _repeated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys occur more than once; without ``first_too`` their first occurrence is spared."""
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order][1:] == keys[order][:-1]) if len(keys) else np.zeros(0, bool)
    if first_too and len(keys):
        same |= np.append(same[1:], False)
    out = np.zeros(len(keys), dtype=bool)
    out[order] = same
    return out


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """(counts of each text, its rates as a matrix)."""
    data, n = texts.data, len(texts)
    words = texts.words()
    hashes = SpanHashes.of_bytes(data)
    word_hashes = hashes(words.starts, words.ends)
    document = words.documents()
    counts = {"n_words": words.per_document}
    in_word = covered(len(data), words.starts, words.ends)
    counts["word_chars"] = per_document(in_word & ((data & 0xC0) != 0x80), texts.offsets)
    counts["n_symbols"] = per_document(_SYMBOLS[data], texts.offsets)

    # lines with a word, equal to an earlier line of the same text
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], texts.offsets[np.searchsorted(texts.offsets, starts, side="right")] if len(starts) else 0)
    with_word = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[with_word], stops[with_word]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(7))
    copies = _repeated(hashes(starts, stops) ^ salt[owner], first_too=False)
    counts["n_dup_lines"] = np.bincount(owner[copies], minlength=n)

    at = np.flatnonzero(words.left() >= 3)
    again = at[_repeated(SpanHashes(word_hashes)(at, at + 3) ^ salt[document[at]], first_too=True)]
    counts["n_repeat_words"] = per_document(covered(len(words), again, again + 3), words.bounds)

    some = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    rates = np.stack(
        [
            counts["n_symbols"] / some,
            counts["n_repeat_words"] / some,
            per_document(_UPPER[data], texts.offsets) / chars,
            per_document(_PUNCTUATION[data], texts.offsets) / chars,
            counts["word_chars"] / some,
        ],
        axis=1,
    )
    return counts, rates


@dataclass
class IsolationForest:
    """Trees as arrays: node i of a tree sends a row to node 2i + 1 or 2i + 2."""

    features: np.ndarray  # trees x nodes; -1 at leaves
    cuts: np.ndarray
    depths: np.ndarray  # path length that a row ending at the node counts with
    expected: float
    threshold: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores: about 0.5 and less for usual rows, towards 1 for unusual ones."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for features, cuts, depths in zip(self.features, self.cuts, self.depths, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := features[node] >= 0).any():
                right = rows[each, np.maximum(features[node], 0)] >= cuts[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depths[node]
        return 2.0 ** (-total / len(self.features) / self.expected)


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def fit_forest(rows: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 11) -> IsolationForest:
    random = np.random.default_rng(seed)
    size = min(rows_per_tree, len(rows))
    height = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (height + 1) - 1
    features = np.full((trees, nodes), -1, dtype=np.int64)
    cuts, depths = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        waiting = [(0, 0, rows[random.choice(len(rows), size, replace=False)] if size else rows)]
        while waiting:
            node, depth, own = waiting.pop()
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            free = np.flatnonzero(high > low)
            if depth == height or not len(free):
                depths[t, node] = depth + _expected_path(len(own))
                continue
            f = random.choice(free)
            cut = random.uniform(low[f], high[f])
            cut = cut if cut > low[f] else high[f]
            features[t, node], cuts[t, node] = f, cut
            right = own[:, f] >= cut
            waiting += [(2 * node + 1, depth + 1, own[~right]), (2 * node + 2, depth + 1, own[right])]
    return IsolationForest(features, cuts, depths, _expected_path(max(size, 2)))


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float) -> float:
    """The score that best parts good from bad rows, with at most a share ``loss`` of the good above it.

    ``good`` and ``bad`` count the rows of each of the distinct ``scores``.
    """
    if not good.sum():
        return 1.0
    order = np.argsort(scores)
    lost = 1 - np.cumsum(good[order]) / good.sum()
    caught = 1 - np.cumsum(bad[order]) / max(bad.sum(), 1)
    usable = (good[order] > 0) & (lost <= loss)
    return float(scores[order][np.argmax(np.where(usable, caught - lost, -2.0))])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
    max_rows: int = 10_000,
    good_rows_lost: float = 0.01,
) -> IsolationForest:
    """Fit the forest on about ``max_rows`` documents and its threshold on all labelled ones.

    The sample is chosen by a hash of the key, so it is the same in every run. Without labels of
    good rows (``quality`` 1) no threshold can be set and the forest rejects nothing.
    """
    share = F.pmod(F.xxhash64(F.col(key_col).cast("string"), F.lit("forest")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    total = docs.select(key_col).count()
    sample = docs.where(share * total < max_rows).select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    measured = map_texts(sample, [T.StructField("rates", T.ArrayType(T.DoubleType()))], lambda t: [pa.array(list(measure(t)[1]), pa.list_(pa.float64()))])
    rates = np.array(measured.select("rates").toArrow()["rates"].to_pylist(), dtype=float).reshape(-1, len(RATES))
    forest = fit_forest(rates[np.lexsort(rates.T)])  # rows arrive in any order

    shared = docs.sparkSession.sparkContext.broadcast(forest)
    step = lambda t: [pa.array(np.ceil(shared.value.score(measure(t)[1]) * SCORE_STEPS).astype(np.int64))]
    known = labels.groupBy(F.col(key_col).alias("key")).agg(F.min(quality_col).alias("good"))
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    scored = map_texts(texts, [T.StructField("step", T.LongType())], step).select(F.col("row.key").alias("key"), "step")
    counts = scored.join(known, "key").groupBy("step").agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")).toArrow()
    forest.threshold = calibrate(counts["step"].to_numpy() / SCORE_STEPS, counts["good"].to_numpy(), counts["bad"].to_numpy(), good_rows_lost)
    return forest


def judge(docs: DataFrame, forest: IsolationForest, text_col: str = "text") -> DataFrame:
    """Column ``row`` (the input row), the counts, ``base_failed``, ``anomaly`` and ``kept``.

    The base rules reject texts of fewer than 50 words, null ones included, and those of which
    more than half lies in repeated three-word windows; the forest judges the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def work(texts: Texts) -> list[pa.Array]:
        counts, rates = measure(texts)
        failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
        anomaly = shared.value.score(rates)
        kept = ~failed & (anomaly <= shared.value.threshold)
        return [*[pa.array(counts[c].astype(np.int64)) for c in COUNTS], pa.array(failed), pa.array(anomaly), pa.array(kept)]

    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("anomaly", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return map_texts(docs, fields, work, text_col)
