"""Connected components, and groups of rows compared in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tables


#: Links that one task can surely hold; once no more are left, one task finishes.
LINKS_IN_TASK = 2_000_000


def components(links: DataFrame, one: str = "a", other: str = "b", in_task: int = LINKS_IN_TASK) -> DataFrame:
    """The connected component of every id in ``links``: columns ``id`` and ``component``, its smallest id.

    Each round moves every node to the neighbour, or itself, that comes first in a fresh
    random order, and joins the links of nodes that have met. The links left shrink by a
    constant factor a round, whatever the shape of the graph, and no node's links are ever
    gathered in one place. The last ``in_task`` links are followed up in a single task.
    """
    left = tables.saved(links.select(F.col(one).alias("a"), F.col(other).alias("b")).distinct())
    at, turn = None, 0
    while left.count() > in_task:
        if at is None:
            at = tables.saved(left.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("at")))
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("order"), F.col(node).alias("node"))
        both = left.select("a", "b").union(left.select("b", "a"))
        moves = tables.saved(both.groupBy("a").agg(F.min(order("b")).alias("next")).select(
            F.col("a").alias("from"), F.least("next", order("a"))["node"].alias("to")))
        at = tables.saved(at.join(moves, F.col("at") == F.col("from"), "left").select("id", F.coalesce("to", "at").alias("at")))
        left = left.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        left = left.join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        left = tables.saved(left.filter("a != b").distinct())
    ends = left.repartition(1).mapInArrow(united, "id long, component long")
    if at is None:
        return ends
    joined = at.join(ends.withColumnRenamed("id", "at"), "at", "left").select("id", F.coalesce("component", "at").alias("root"))
    first = joined.groupBy("root").agg(F.min("id").alias("component"))
    return joined.join(first, "root").select("id", "component")


def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id that each id is connected with over all links (a, b) of the batches."""
    held = [(np.asarray(x.column("a")), np.asarray(x.column("b"))) for x in batches if x.num_rows]
    if not held:
        return
    one, other = (np.concatenate(x) for x in zip(*held))
    ids, ends = np.unique(np.r_[one, other], return_inverse=True)
    one, other = ends[: len(one)], ends[len(one):]
    least = np.arange(len(ids))
    while True:
        low = np.minimum(least[one], least[other])
        new = least.copy()
        np.minimum.at(new, least[one], low)
        np.minimum.at(new, least[other], low)
        new = new[new]
        if (new == least).all() and (new[one] == new[other]).all():
            break
        least = new
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[least])], ["id", "component"])


def in_blocks(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """``rows`` sent to where they meet their group's other rows, ``size`` or so at a time.

    A group above ``size`` rows is dealt into blocks, and every pair of blocks meets in a
    place of its own, so any two rows of a group meet once or, within a block, in one
    place. Adds ``block`` (the row's own), ``one`` and ``other`` (the two that meet), and
    sorts each partition so that rows that meet are next to each other.
    """
    large = rows.groupBy(group).count().filter(F.col("count") > size).select(
        group, F.ceil(F.col("count") / size).cast("int").alias("blocks"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    met: Column = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("met", met).withColumns(
        {"one": F.least("block", "met"), "other": F.greatest("block", "met")}).drop("met", "blocks")
    return dealt.repartition(group, "one", "other").sortWithinPartitions(group, "one", "other")


def meetings(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of equal ``keys`` in sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [np.asarray(batch.column(k)) for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(bounds[:-1], bounds[1:]):
            key = tuple(v[start] for v in values)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row it is connected with."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = np.zeros(len(linked), bool)
            reached[i] = True
            edge = reached.copy()
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            root[reached] = i
    return root


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of membership tables."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        total += table @ table.T
    return total
