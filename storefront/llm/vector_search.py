"""Exact search for the vectors with the largest inner product.

Queries and vectors meet in blocks of bounded size. Within a block the vectors lie as postings, one
list of rows and weights for each dimension. A query goes through its own non-zero dimensions and adds
each list, weighted, to an array with a score for every row. A partition selection takes the best of
them, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir

#: Queries and vectors that meet in one group.
BLOCK_ROWS = 8192


def to_integers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class Postings:
    """For each dimension, the rows of some vectors that are not zero there, and their weights."""

    def __init__(self, vectors: pa.ListArray):
        self.rows = len(vectors)
        lengths = np.diff(vectors.offsets.to_numpy())
        weights = vectors.flatten().to_numpy()
        row = np.repeat(np.arange(self.rows), lengths)
        term = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        order = np.argsort(term, kind="stable")
        order = order[weights[order] != 0]
        bounds = np.searchsorted(term[order], np.arange(lengths.max(initial=0) + 1))
        self.lists = [(row[order[a:b]], weights[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        # a list of every row needs no row numbers
        self.lists = [(slice(None) if len(rows) == self.rows else rows, weights) for rows, weights in self.lists]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The query's inner product with every row."""
        total = np.zeros(self.rows, dtype=np.int64)
        for term in np.flatnonzero(query[: len(self.lists)]):
            rows, weights = self.lists[term]
            total[rows] += query[term] * weights
        return total


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[: k - len(above)])


def _one_row_an_id(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    usable = rows.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").alias("vector")).dropna()
    return usable.groupBy("id").agg(F.min("vector").alias("vector"))


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` vectors of other ids with the highest inner product.

    Both tables hold ids and arrays of long integers; missing components count as zero. Equal scores
    rank by the smaller id, and a query with fewer than ``k`` partners gets all of them. Rows without
    id or vector take no part; of rows that share an id, the one with the least vector does. Sums
    beyond 64 bits wrap around.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    asked = _one_row_an_id(queries, id_col, vector_col).checkpoint()
    given = _one_row_an_id(vectors, id_col, vector_col).checkpoint()
    across, down = (max(1, -(-rows.count() // BLOCK_ROWS)) for rows in (asked, given))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.select(own(across).alias("across"), every(down).alias("down"), "id", "vector")
    right = given.select(every(across).alias("across"), own(down).alias("down"), "id", "vector")

    def best(block: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, found = rows["id"].to_numpy(), []
        postings = Postings(rows["vector"].combine_chunks())
        for query, vector in zip(block["id"].to_numpy(), block["vector"], strict=True):
            scores = postings.scores(vector.values.to_numpy())
            a, b = np.searchsorted(ids, [query, query + 1])
            places = best_places(np.delete(scores, slice(a, b)), k)
            places[places >= a] += b - a
            found.append((np.full(len(places), query), ids[places], scores[places]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    keys = ("across", "down")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
