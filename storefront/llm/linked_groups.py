"""Groups of linked items, in collections too large for one machine or one task.

Candidate links come in buckets (items that share a hash) and clusters (chains of candidates).
Both are streamed as sorted runs, so a task holds one run at a time. What links within a run is
explored by expanding one item after another against those not reached yet: members of a large
group of copies are reached at once and never compared in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir

LINKS = "node bigint, `group` bigint"
#: Pairs of items that are compared in one call.
AT_ONCE = 1 << 13

#: ``near(i, others)`` tells which others link to i, or may do so.
Near = Callable[[int, np.ndarray], np.ndarray]
#: ``linked(left, right)`` tells which pairs link.
Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest group of each node.

    Nodes are grouped wrapped in a struct, so that a join by node deals these rows out anew. Only then
    can Spark split the other side where one node has very many neighbours.
    """
    return edges.groupBy(F.struct("node").alias("key")).agg(F.min("group").alias("least")).select("key.node", "least")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group): each linked node with the smallest node of its connected group.

    ``links`` has columns node and group, in any order of the two. The smallest node of each group
    is listed too. Every step joins each node's neighbours to the least of them, so the steps grow
    with the logarithm of a group's width.
    """
    ensure_checkpoint_dir(links.sparkSession)
    lower = lambda rows: rows.where("node > `group`").distinct()
    state = lambda rows: rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "group"))).first()
    edges = lower(links.select(F.greatest("node", "group").alias("node"), F.least("node", "group").alias("group"))).checkpoint()
    before, now = None, state(edges)
    while now != before:
        turned = edges.select(F.col("group").alias("node"), F.col("node").alias("group"))
        least = _least_neighbour(edges.unionByName(turned)).select("node", F.least("node", "least").alias("least"))
        # every larger neighbour goes to the node's least one, then every smaller neighbour and the node itself
        wide = lower(edges.unionByName(turned).join(least, "node").where("`group` > node").select(F.col("group").alias("node"), F.col("least").alias("group")))
        least = _least_neighbour(wide)
        pairs = wide.join(least, "node").select(F.explode(F.array("node", "group")).alias("node"), F.col("least").alias("group"))
        edges = lower(pairs).checkpoint()
        before, now = now, state(edges)
    return edges.unionByName(edges.select(F.col("group").alias("node"), "group").distinct())


def explore(n: int, *near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of the group of each of n items; ``near(i, others)`` tells which others link to i.

    Of several such functions, one is only asked about what those before it have not joined.
    """
    first = np.arange(n)
    waiting = first.copy()
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        reached = [[root], *([] for _ in near[1:]), []]
        while len(waiting) and any(reached[:-1]):
            step = next(k for k, items in enumerate(reached) if items)
            i = reached[step].pop()
            reached[step + 1].append(i)
            hit = near[step](i, waiting)
            found, waiting = waiting[hit], waiting[~hit]
            first[found] = root
            reached[0].extend(found.tolist())
    return first


def join_pairs(first: np.ndarray, ends: np.ndarray, items: np.ndarray, possible: Near, linked: Linked) -> np.ndarray:
    """Join groups further by links of some items, given in order; item i may link to those between it and ``ends[i]``.

    Many pairs are compared in one call, and none within a group, as far as it is known by then.
    """
    first, held, n = first.copy(), [], 0
    for i, end in zip(items.tolist(), ends[items].tolist(), strict=True):
        others = i + 1 + np.flatnonzero(first[i + 1 : end] != first[i])
        if len(others):
            others = others[possible(i, others)]
            held.append((np.full(len(others), i), others))
            n += len(others)
        if held and (n >= AT_ONCE or i == items[-1]):
            left, right = (np.concatenate(x) for x in zip(*held, strict=True))
            held, n = [], 0
            for lo in range(0, len(left), AT_ONCE):
                a, b = left[lo : lo + AT_ONCE], right[lo : lo + AT_ONCE]
                apart = first[a] != first[b]
                a, b = a[apart], b[apart]
                hit = linked(a, b)
                for x, y in zip(a[hit].tolist(), b[hit].tolist(), strict=True):
                    low, high = sorted((first[x], first[y]))
                    if low != high:
                        run = first[low : ends[x]]
                        run[run == high] = low
    return first


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no run of equal values is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(0)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, *([batch.slice(0, last)] if last else [])])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def link_runs(rows: DataFrame, key: str, prepare: Callable[[pa.Table], Near | tuple[Near, Near, Linked]]) -> DataFrame:
    """Links between rows of one key, at most one fewer than rows; ``rows`` has a column node.

    ``prepare`` takes some rows and returns ``near(i, others)`` over their positions, for :func:`explore`. Where a
    comparison is cheaper for many pairs at once, it returns three functions for :func:`join_pairs` instead: which
    pairs are likely to link, which others may, and which do. The first row of each key is then compared before the others.
    """
    ordered = rows.select(key, *[c for c in rows.columns if c != key]).repartition(key).sortWithinPartitions(key)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            nodes = table["node"].to_numpy()
            bounds = run_bounds(table.column(0).to_numpy())
            firsts = np.arange(len(nodes))
            found = prepare(table)
            if isinstance(found, tuple):
                likely, possible, linked = found
                ends, seeds, every = np.repeat(bounds[1:], np.diff(bounds)), bounds[:-1], firsts
                for items, near in ((seeds, likely), (np.delete(every, seeds), likely), (every, possible)):
                    firsts = join_pairs(firsts, ends, items, near, linked)
            else:
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if b - a > 1:
                        firsts[a:b] = a + explore(b - a, lambda i, others, a=a: found(a + i, a + others))
            linked_rows = nodes != nodes[firsts]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked_rows]), pa.array(nodes[firsts][linked_rows])], names=["node", "group"])

    return ordered.mapInArrow(link, LINKS)


def deal(members: DataFrame, limit: int) -> DataFrame:
    """Cut clusters into tasks: (node, group, task), where any two nodes of a cluster share a task.

    ``members`` has columns node, group and weight. A cluster of more than ``limit`` weight is cut
    into pieces, and each two of its pieces meet in a task of their own.
    """
    totals = members.groupBy("group").agg(F.ceil(F.sum("weight") / limit).alias("pieces"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1), lambda i: i != own)
    meetings = F.transform(others, lambda i: F.xxhash64("group", F.least(i, own), F.greatest(i, own)))
    tasks = F.when(F.col("pieces") > 1, meetings).otherwise(F.array(F.xxhash64("group")))
    return members.join(totals, "group").select("node", "group", F.explode(tasks).alias("task"))
