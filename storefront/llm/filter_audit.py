"""Show how the filters of a cleaning run interact, for every order they could run in.

Five filters have 32 subsets. Each document becomes one 32-bit word, its truth table: bit s is set if
the document survives every filter of subset s. Counting each bit over all words gives the survivors of
all subsets, and from those follows what any filter removes at any place in any order. The bits are
counted by carry-save addition: three words become a word of sums and a word of carries in five logical
operations, each on all 32 bits at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir

#: Fewer than 200 words, few distinct words, many capitals, symbols, and copies of another text.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)

#: Truth table of each set of failed filters: bit s is set if subset s has none of them.
TRUTH = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], dtype=np.uint32)

_ORDERS = ["".join(p) for p in permutations(FILTERS)]
#: For each order and step: its filter, and the subsets that have run before and after it.
_FILTER = np.array([[FILTERS.index(c) for c in order] for order in _ORDERS])
_AFTER = np.cumsum(1 << _FILTER, axis=1)
_BEFORE = _AFTER - (1 << _FILTER)

RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, failed): the filters that each document fails, as the bits 1 to 16 for A to E.

    A null text counts as empty and a null part as ''. Of equal texts only those with the smallest id
    pass E; a null id counts as larger than any other, and equal ids pass together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(f"`{part_col}`", F.lit("")).alias("part"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    cut = text.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    n = F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = [n < 200, 100 * F.size(F.array_distinct("words")) < 50 * n, 100 * capitals > 2 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    own = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(fails)), F.lit(0))
    facts = cut.select("id", "part", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("content")).checkpoint()
    first = facts.groupBy(F.col("content").alias("same")).agg(F.min("id").alias("first"))
    is_first = F.col("id").eqNullSafe(F.col("first")) & (F.col("content") == F.col("same"))
    return facts.join(first, is_first, "left").select("id", "part", (F.col("own") + F.when(F.col("same").isNull(), 16).otherwise(0)).alias("failed"))


def count_bits(words: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How many words of each group have each of the 32 bits set; ``group`` is sorted and names each word's group."""
    counts = np.zeros((groups, 32), dtype=np.int64)
    weight = 1
    while len(words):
        carries, owners = [], []
        while True:
            place = np.arange(len(group)) - np.searchsorted(group, group)
            third = np.flatnonzero(place % 3 == 2)
            if not len(third):
                break
            a, b, c = words[third - 2], words[third - 1], words[third]
            carries.append(a & b | (a ^ b) & c)
            owners.append(group[third])
            left = np.ones(len(words), dtype=bool)
            left[third - 1] = left[third - 2] = False
            words = words.copy()
            words[third] = a ^ b ^ c
            words, group = words[left], group[left]
        np.add.at(counts, group, weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64))
        if not carries:
            break
        words, group = np.concatenate(carries), np.concatenate(owners)
        order = np.argsort(group, kind="stable")
        words, group, weight = words[order], group[order], 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a batch and each subset of filters, all, good and toxic survivors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column(0).dictionary_encode()
        part, names = parts.indices.to_numpy(), parts.dictionary
        order = np.argsort(part, kind="stable")
        part, words = part[order], TRUTH[batch.column(1).to_numpy()[order]]
        counts = [count_bits(words, part, len(names))]
        for i in (2, 3):
            chosen = batch.column(i).to_numpy(zero_copy_only=False)[order]
            counts.append(count_bits(words[chosen], part[chosen], len(names)))
        subset = np.tile(np.arange(SUBSETS, dtype=np.int32), len(names))
        named = names.take(pa.array(np.repeat(np.arange(len(names)), SUBSETS)))
        yield pa.RecordBatch.from_arrays([named, pa.array(subset), *(pa.array(c.ravel()) for c in counts)], names=["part", "subset", "n", "good", "toxic"])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            n, good, toxic = (np.array([c[x] for c in counts]) for x in ("n", "good", "toxic"))
            removed = n[_BEFORE] - n[_AFTER]
            failing = (n[0] - n[1 << np.arange(len(FILTERS))])[_FILTER]
            alone = (n[SUBSETS - 1 - (1 << np.arange(len(FILTERS)))] - n[SUBSETS - 1])[_FILTER]
            over_orders = np.bincount(_FILTER.ravel(), removed.ravel()).astype(np.int64)[_FILTER]
            values = [n[_AFTER], removed, failing - removed, alone, good[_BEFORE] - good[_AFTER], toxic[_BEFORE] - toxic[_AFTER], over_orders]
            steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(_ORDERS))
            orders = pa.array(_ORDERS).take(pa.array(np.repeat(np.arange(len(_ORDERS)), len(FILTERS))))
            names = [column.split()[0] for column in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps)), orders, pa.array(steps), *(pa.array(v.ravel()) for v in values)], names=names)


def audit(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each part of the documents.

    ``judged`` comes from :func:`judge`; ``labels`` has doc_id, quality and toxic (1 or not). An id labelled more than
    once counts as good or toxic if any of its labels says so. Counts are of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``,
    what the filter removes summed over all orders.
    """
    is_one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(is_one("quality"), is_one("toxic"))
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    rows = judged.join(known, "id", "left").select("part", F.col("failed").cast("int"), flag("quality"), flag("toxic"))
    partial = rows.mapInArrow(_survivors, "part string, subset int, n bigint, good bigint, toxic bigint")
    survivors = partial.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    subsets = survivors.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("subsets"))
    return subsets.mapInArrow(_report, RESULT)
