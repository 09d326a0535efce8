"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on a bounded number of documents of each language; the matrix of
log probabilities (n-gram buckets times languages) is small whatever the corpus, and is
broadcast. Scoring adds up the matrix rows of a document's n-grams for a block of documents
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.characters import code_points, folded_letters
from storefront.llm.text_arrays import Texts, map_texts

UNDETERMINED = "und"
#: N-grams of one, two and three characters share this many hash buckets.
BUCKETS = 1 << 14
MAX_N = 3


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each n-gram, first n-gram of each document and the end, letters per document).

    All that is not a letter counts as one and the same gap; n-grams of gaps alone are left out.
    """
    points, bounds, _ = code_points(texts)
    letters = folded_letters()[points].astype(np.uint64)
    gap = letters == 0
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    buckets, owners, key = [], [], np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, MAX_N + 1):
        if len(letters) < n:
            break
        key = key[: len(letters) - n + 1] * np.uint64(0x110001) + letters[n - 1 :] + np.uint64(1)
        last = document[n - 1 :]
        use = (document[: len(last)] == last) & ~(gap[: len(last)] & gap[n - 1 :])
        buckets.append(((key[use] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 14)).astype(np.int32))
        owners.append(last[use])
    counts = np.bincount(document[~gap], minlength=len(texts))
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64), counts
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)), counts


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # buckets x languages


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", rows_per_language: int = 5000
) -> LanguageModel:
    """Fit on about ``rows_per_language`` documents of each language, chosen by a hash of their key.

    Rows without text or language teach nothing. Every language counts as equally likely.
    """
    labelled = labelled.select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"), F.col(key_col).cast("string").alias("key")
    ).where("text is not null and lang is not null")
    totals = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    position = F.pmod(F.xxhash64(F.coalesce("key", F.lit("")), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # one row per language: far smaller than the model, which has a column for each
    sample = labelled.join(F.broadcast(totals), "lang").where(position * F.col("total") < rows_per_language).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = Texts.of(batch.column(0))
            names = batch.column(1).to_pylist()
            for lo, hi in texts.blocks():
                buckets, bounds, _ = _ngrams(texts.part(lo, hi))
                own = np.array(names[lo:hi], dtype=object)
                for lang in set(own):
                    of = np.repeat(own == lang, np.diff(bounds))
                    sums[lang] = sums.get(lang, 0) + np.bincount(buckets[of], minlength=BUCKETS)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["lang", "bucket", "n"]
            )

    counts = sample.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(counts["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    matrix = np.full((BUCKETS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        of = names == lang
        matrix[counts["bucket"].to_numpy()[of], i] += counts["n"].to_numpy()[of]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Column ``row`` (the input row), ``lang_pred`` and its posterior probability ``score``.

    Texts that are null or have no letter, and all texts if the model learned no language,
    get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts) -> list[pa.Array]:
        model = shared.value
        buckets, bounds, letters = _ngrams(texts)
        known = (letters > 0) & (np.diff(bounds) > 0)
        if not known.any() or not model.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        sums = np.stack([np.add.reduceat(column[buckets], bounds[:-1][known], dtype=np.float64) for column in np.ascontiguousarray(model.log_probabilities.T)], axis=1)
        best = sums.argmax(axis=1)
        score = np.zeros(len(texts))
        score[known] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        names[known] = np.array(model.languages, dtype=object)[best]
        return [pa.array(names, pa.string()), pa.array(score)]

    return map_texts(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], work, text_col)
