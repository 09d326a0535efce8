"""Remove phrases that an earlier document already has.

The collection is cut into blocks in the order of document ids, and every phrase of ``window``
words is looked up, by its hash, among the phrases of all blocks up to its own. Words under any phrase
that an earlier document has are removed, wherever the repeat begins and whichever documents it comes from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storefront.llm import blocks
from storefront.llm.text_arrays import SPANS, SpanHashes, Texts, Words, covered, join_words, per_document, spans_array


def _phrases(texts: Texts, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the first word of each phrase, and the phrases' keys."""
    parts, hashes = [texts.part(lo, hi) for lo, hi in texts.blocks()], []
    words = texts.words()
    for part in parts:
        own = part.words()
        hashes.append(SpanHashes.of_bytes(part.data)(own.starts, own.ends))
    at = np.flatnonzero(words.left() >= window)
    if not len(at):
        return words, at, np.zeros(0, dtype=np.uint64)
    return words, at, SpanHashes(np.concatenate(hashes))(at, at + window)


def remove_repeated_phrases(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20
) -> DataFrame:
    """Drop each word covered by a ``window``-word phrase that a document with a smaller id has.

    Returns column ``row`` (the input row) with ``n_words``, ``n_removed``, ``removed`` (runs of
    removed words) and ``kept_text`` (the other words, joined by one blank). Phrases are judged
    on the input. Null texts have no words; rows of one id don't remove each other's words;
    null ids count as larger than all others.
    """
    placed, n = blocks.cut_by_id(docs, id_col, text_col, block_bytes)

    def index(table: pa.Table) -> pa.Table:
        _, texts = blocks.in_order(table, text_col)
        return blocks.send(table["block"][0].as_py(), 0, np.unique(_phrases(Texts.of(texts), window)[2]), n)

    seen = blocks.find_elsewhere(placed.groupBy("block").applyInArrow(index, blocks.ANSWER))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", SPANS), T.StructField("kept_text", T.StringType())]
    schema = T.StructType([T.StructField("row", docs.schema), *fields])

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, column = blocks.in_order(table, text_col)
        texts = Texts.of(column)
        words, at, keys = _phrases(texts, window)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        known, _ = blocks.read_bits(answers, 0, distinct, n)
        ids = table["id"].to_numpy()[words.documents()[at]]
        repeated = at[known[which] | (ids[first][which] < ids)]
        gone = covered(len(words), repeated, repeated + window)
        columns = [pa.array(words.per_document), pa.array(per_document(gone, words.bounds)), spans_array(gone, words.bounds), join_words(texts.data, words, ~gone)]
        return pa.table([table["row"], *columns], names=schema.names)

    return placed.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(parse, schema)
