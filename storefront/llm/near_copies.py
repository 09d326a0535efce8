"""Find documents that share most of their word shingles.

Each distinct set of shingles is sketched with HyperMinHash: its hashes fall into buckets, and
of the least hash in each bucket only the number of leading zeros and a few bits after them are
kept. Sets that agree in a band of registers become candidates if the Jaccard index estimated
from all registers, corrected for chance collisions, comes near the threshold. The full sets of
each cluster of candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.linked_groups import connected_groups, deal, link_runs
from storefront.llm.text_arrays import ASCII_LOWER, SpanHashes, Texts, distinct, gather_runs, mix
from storefront.runtime import ensure_checkpoint_dir

REGISTERS = 128
MANTISSA_BITS = 10
#: Registers in a band: sets with a Jaccard index of 0.8 miss each other in all bands once in 10 million.
BAND = 4
#: Buckets with more members count as one cluster without a look at their sketches.
BUCKET_LIMIT = 2048
#: Shingles compared in one task.
TASK_SHINGLES = 1 << 20
#: Standard deviations that an estimate may fall short of the threshold.
MARGIN = 4.5

#: Where the register of an empty bucket is borrowed from: each row lists all buckets in its own order.
_LENDERS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


@dataclass
class ShingleSets:
    """Set i holds the sorted hashes ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle: int) -> ShingleSets:
        lowered = Texts(ASCII_LOWER[texts.data], texts.offsets)
        words = lowered.words()
        hashes = SpanHashes(SpanHashes.of_bytes(lowered.data)(words.starts, words.ends))
        left = words.left()
        short = (words.per_document < shingle) & (words.per_document > 0)
        starts = np.sort(np.append(np.flatnonzero(left >= shingle), words.bounds[:-1][short]))
        keys = hashes(starts, starts + np.minimum(left[starts], shingle))
        bounds = np.searchsorted(starts, words.bounds)
        return cls(*distinct(keys, bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self) -> np.ndarray:
        """One hash for each set, whatever the order of its members."""
        total = np.append(np.uint64(0), np.cumsum(mix(self.keys), dtype=np.uint64))
        return mix(total[self.bounds[1:]] - total[self.bounds[:-1]])

    def sketch(self) -> np.ndarray:
        """Registers of each set; those of an empty set are 0."""
        slot = np.repeat(np.arange(len(self.sizes)) * REGISTERS, self.sizes) + (self.keys >> np.uint64(57)).astype(np.int64)
        least = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else slot
        fraction, exponent = np.frexp((self.keys[least] << np.uint64(7) | np.uint64(127)).astype(np.float64))
        zeros = np.minimum(64 - exponent, 62)
        mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
        registers = np.zeros(len(self.sizes) * REGISTERS, dtype=np.uint16)
        registers[slot[least]] = 1 + (zeros << MANTISSA_BITS) + mantissa
        registers = registers.reshape(-1, REGISTERS)
        full = registers.copy()
        rows, columns = np.nonzero((registers == 0) & (self.sizes > 0)[:, None])
        for step in range(REGISTERS):
            lent = registers[rows, _LENDERS[columns, step]]
            full[rows, columns] = lent
            rows, columns = rows[lent == 0], columns[lent == 0]
            if not len(rows):
                break
        return full

    def near(self, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
        """Which other sets share at least ``percent`` of the union with a set."""
        _, numbers = np.unique(self.keys, return_inverse=True)
        marked = np.zeros(len(numbers) + 1, dtype=bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own, sizes = numbers[self.bounds[i] : self.bounds[i + 1]], self.sizes_of(others)
            linked = 100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own))
            some = others[linked]
            if len(some):
                sizes = sizes[linked]
                marked[own] = True
                shared = np.add.reduceat(marked[numbers[gather_runs(self.bounds[some], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
                marked[own] = False
                linked[linked] = 100 * shared >= percent * (sizes + len(own) - shared)
            return linked

        return near

    def sizes_of(self, sets: np.ndarray) -> np.ndarray:
        return self.bounds[sets + 1] - self.bounds[sets]


def estimated_near(registers: np.ndarray, sizes: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which other sets may reach ``percent``, by their sketches."""
    share = percent / 100

    def near(i: int, others: np.ndarray) -> np.ndarray:
        equal = (registers[others] == registers[i]).mean(axis=1)
        own, size = float(sizes[i]), sizes[others].astype(float)
        chance = 0.72 / (1 << MANTISSA_BITS) * own * size / (own + size) ** 2  # two unrelated least hashes look alike
        spread = np.sqrt(share * (1 - share) / np.minimum(np.minimum(own, size), REGISTERS))
        return (equal - chance) / (1 - chance) >= share - MARGIN * spread

    return near


def _sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n_shingles, node, registers) of each document; node names its set and is null if that is empty."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_key"), F.col(f"`{text_col}`").alias("text"))
    fields = [("n_shingles", T.LongType()), ("node", T.LongType()), ("registers", T.BinaryType())]
    schema = T.StructType([rows.schema["id"], rows.schema["text_key"], *[T.StructField(*f) for f in fields]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch.column(2))
            for lo, hi in texts.blocks():
                sets = ShingleSets.of(texts.part(lo, hi), shingle)
                node = pa.array(sets.sums().view(np.int64), mask=sets.sizes == 0)
                registers = pa.array([x.tobytes() for x in sets.sketch()], pa.binary())
                own = [batch.column(i).slice(lo, hi - lo) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(sets.sizes), node, registers], names=schema.names)

    return rows.mapInArrow(run, schema)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(REGISTERS // BAND, dtype=np.uint64))
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16)
        bands = mix(registers.view(np.uint64).reshape(-1, REGISTERS // BAND) ^ salt)
        nodes = np.repeat(batch.column(0).to_numpy(), bands.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(bands.ravel().view(np.int64)), pa.array(nodes)], names=["bucket", "node"])


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets whose estimate comes near ``percent``."""
    # a set of fewer members can only reach the threshold with an equal one
    linkable = sets.where(F.col("n_shingles") * (100 - percent) >= percent)
    members = linkable.select("node", "registers").mapInArrow(_bands, "bucket bigint, node bigint")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first")).where("size > 1")
    shared = members.join(sizes, "bucket")
    large = shared.where(F.col("size") > BUCKET_LIMIT).select("node", F.col("first").alias("group"))
    small = shared.where(F.col("size") <= BUCKET_LIMIT).select("bucket", "node").join(sets.select("node", "n_shingles", "registers"), "node")

    def prepare(table: pa.Table):
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        return estimated_near(registers, table["n_shingles"].to_numpy(), percent)

    return large.unionByName(link_runs(small, "bucket", prepare))


def find_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``shingle``-word sequences share at least ``percent`` of their union.

    Words are runs without white space, A-Z in lower case. A shorter text is one shingle; a text
    without words has an empty set and is linked with nothing. Returns for every row its id,
    ``text_key`` (a hash of its text), ``n_shingles``, ``group`` (a number that its group shares;
    null for an empty set), ``component_id`` (the group's smallest id; null if all are null) and
    ``kept`` (the row bears that id).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = _sketches(docs, shingle, id_col, text_col).checkpoint()
    sets = rows.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.min("id").alias("id"), F.min(F.struct("id", "text_key")).alias("place")
    ).checkpoint()
    clusters = connected_groups(_candidates(sets, percent))
    members = clusters.join(sets.select("node", F.col("n_shingles").alias("weight"), "place"), "node")
    tasks = deal(members, TASK_SHINGLES).drop("group")

    wanted = members.select("node", F.col("place.id").alias("id"), F.col("place.text_key").alias("text_key"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_key"), F.col(f"`{text_col}`").alias("text"))
    found = texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]) & (texts["text_key"] == wanted["text_key"])).select("node", "text")

    prepare = lambda table: ShingleSets.of(Texts.of(table["text"].combine_chunks()), shingle).near(percent)
    links = connected_groups(link_runs(found.join(tasks, "node"), "task", prepare))
    grouped = sets.select("node", "id").join(links, "node", "left").withColumn("group", F.coalesce("group", "node"))
    own = grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("node", "group", "component_id")
    result = rows.join(own, "node", "left").withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
    kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return result.select(F.col("id").alias(id_col), "text_key", "n_shingles", "group", "component_id", kept)


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies, the one with the smallest id.

    Texts without words are no copies of each other. Of rows that share id and text one stays.
    """
    found = find_near_copies(docs, shingle, percent, id_col, text_col)
    group = F.coalesce("group", F.xxhash64(id_col, "text_key", F.lit("alone")))
    best = found.groupBy(group.alias("group")).agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_key")).alias("best"))
    best = best.select("best.id", "best.text_key").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    whole = docs.select(F.col(f"`{id_col}`").alias("own_id"), F.xxhash64(F.col(f"`{text_col}`")).alias("own_key"), row)
    left = whole.join(best, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left_semi")
    return left.dropDuplicates(["own_id", "own_key"]).select("row.*")
