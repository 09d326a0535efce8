"""Documents in blocks of bounded size, and an index over the keys that all blocks hold.

Finding repeats across a collection compares every key (a hashed phrase, say) with all others.
Here each block sends its distinct keys once, sorted and packed, to the bucket that owns their
range; the bucket answers with two bits a key, in the same order. The block computes its keys
again and reads the answer off the bits. A key that a third of all documents share thus
counts once per block, no task holds more than a block or a bucket, and texts move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANSWER = "block int, stage int, bucket int, payload binary"
LAST_ID = (1 << 63) - 1


def cut_by_id(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """(columns ``block``, ``id`` and ``row``, number of blocks); blocks follow the order of ids.

    A block holds about ``block_bytes`` of text, or one longer document. Rows of one id share a
    block. Null ids come last. The driver receives one id for every block; larger blocks mean
    fewer of them, and each block writes to each bucket, so scale them with the collection.
    """
    identity = F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID))
    sizes = docs.select(identity.alias("id"), F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).alias("size"))

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, last = block_bytes, None
        for batch in batches:
            starts = []
            for one, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if size + length > block_bytes and one != last:
                    starts.append(one)
                    size = 0
                size, last = size + length, one
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64())], names=["id"])

    ordered = sizes.repartitionByRange("id").sortWithinPartitions("id")
    starts = np.sort(ordered.mapInArrow(first_ids, "id bigint").toArrow()["id"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(starts)
    schema = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("id", T.LongType()), T.StructField("row", docs.schema)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            block = np.searchsorted(shared.value, ids, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), *batch.columns], names=schema.names)

    rows = docs.select(identity.alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(place, schema), max(len(starts), 1)


def in_order(table: pa.Table, text_col: str) -> tuple[pa.Table, pa.Array]:
    """The rows of a block by id and text, so that each pass sees them alike, and their texts."""
    table = table.combine_chunks()
    texts = pc.struct_field(table["row"], [text_col])
    order = pc.sort_indices(pa.table({"id": table["id"], "text": texts}), [("id", "ascending"), ("text", "ascending")])
    texts = texts.take(order)
    return table.take(order), texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of 64-bit keys, in their order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def bucket_bounds(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(buckets that occur in sorted ``keys``, where each begins and the end)."""
    own, first = np.unique(bucket_of(keys, buckets), return_index=True)
    return own, np.append(first, len(keys))


def send(block: int, stage: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Rows of ``ANSWER`` that carry the sorted distinct keys of a block to their buckets."""
    own, bounds = bucket_bounds(keys, buckets)
    payload = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return answer(block, stage, own, payload)


def answer(block: int | np.ndarray, stage: int, buckets: np.ndarray, payload: list[bytes]) -> pa.Table:
    n = len(payload)
    return pa.table(
        {
            "block": pa.array(np.broadcast_to(block, n).astype(np.int32)),
            "stage": pa.array(np.full(n, stage, dtype=np.int32)),
            "bucket": pa.array(np.broadcast_to(buckets, n).astype(np.int32)),
            "payload": pa.array(payload, pa.binary()),
        }
    )


def find_elsewhere(sent: DataFrame) -> DataFrame:
    """For each row of keys sent, two bits per key: does an earlier, and does a later block send it?"""

    def look_up(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, dtype=np.uint64) for x in table["payload"].to_pylist()]
        blocks = table["block"].to_numpy()
        sizes = np.array([len(x) for x in lists])
        keys, owners = np.concatenate(lists), np.repeat(blocks, sizes)
        order = np.lexsort((owners, keys))
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]  # no block sends a key twice
        bits = np.zeros((2, len(keys)), dtype=bool)
        bits[0, order[1:]] = same
        bits[1, order[:-1]] = same
        payload = [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1], axis=1)]
        return answer(blocks, int(table["stage"][0].as_py()), table["bucket"].to_numpy(), payload)

    return sent.groupBy("bucket").applyInArrow(look_up, ANSWER)


def read_bits(answers: pa.Table, stage: int, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(held by an earlier block, held by a later one) for a block's sorted distinct ``keys``."""
    own, bounds = bucket_bounds(keys, buckets)
    rows = answers.filter(pc.equal(answers["stage"], stage))
    payload = dict(zip(rows["bucket"].to_pylist(), rows["payload"].to_pylist(), strict=True))
    found = np.zeros((2, len(keys)), dtype=bool)
    for bucket, a, b in zip(own.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found[:, a:b] = np.unpackbits(np.frombuffer(payload[bucket], dtype=np.uint8), count=2 * (b - a)).reshape(2, -1)
    return found[0], found[1]
