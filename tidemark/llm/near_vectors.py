"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits a sample of the vectors again and again at a point of a random direction.
A vector close to a split goes down both sides, so that near neighbours share a leaf of
some tree. Vectors are compared exactly, in double precision, within leaves only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import groups, tables

COSINE = 0.95
TREES = 8
#: Vectors that the splits are fitted on, at most; every vector is then sent down every tree.
SAMPLE = 50_000
#: Sampled vectors in a leaf, about.
LEAF = 48
#: Half the width of the band around a split that goes down both sides, in standard
#: deviations of what a random direction shows of the farthest distance that counts.
OVERLAP = 0.5
BLOCK = 1024


def fit_trees(sample: np.ndarray, cosine: float, seed: int = 0) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each tree its levels: a direction and a split point for every node.

    ``sample`` holds unit vectors. Each node splits its share of the sample at the median.
    """
    random = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(sample) / LEAF))))
    trees = []
    for _ in range(TREES):
        node, levels = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            ways = random.standard_normal((2**level, sample.shape[1]))
            ways /= np.linalg.norm(ways, axis=1, keepdims=True)
            at = np.einsum("ij,ij->i", sample, ways[node])
            order = np.lexsort((at, node))
            starts = np.searchsorted(node[order], np.arange(2**level + 1))
            middle = np.minimum((starts[:-1] + starts[1:]) // 2, len(sample) - 1)
            splits = at[order][middle]
            levels.append((ways, splits))
            node = 2 * node + (at >= splits[node])
        trees.append(levels)
    return trees


def leaves(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], band: float) -> tuple[np.ndarray, np.ndarray]:
    """Which row is in which leaf of a tree; a row may be in several."""
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for ways, splits in levels:
        off = np.einsum("ij,ij->i", vectors[row], ways[node]) - splits[node]
        low, high = off < band, off >= -band
        row, node = np.r_[row[low], row[high]], np.r_[2 * node[low], 2 * node[high] + 1]
    return row, node


def unit_rows(column: pa.Array) -> np.ndarray:
    """A matrix of unit vectors from an array column whose values have equal length."""
    flat = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def to_leaves(trees: list, band: float):
    """Every vector once for each leaf that it is in, with all leaves it is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                vectors = unit_rows(part.column("vector"))
                found = [leaves(vectors, levels, band) for levels in trees]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([n + (t << len(trees[t])) for t, (_, n) in enumerate(found)])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                all_leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), part.column("copies").take(pa.array(row)), pa.array(leaf),
                     all_leaves.take(pa.array(row)), part.column("vector").take(pa.array(row))],
                    ["id", "copies", "leaf", "leaves", "vector"])

    return run


def leaf_links(cosine: float):
    """Links within leaves: each vector with the first one of its cluster, and how many links it has.

    A link is counted in the first leaf that both vectors are in, so that none counts twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in groups.meetings(batches, ["leaf", "one", "other"]):
            met = met.combine_chunks()
            ids, copies, block = (np.asarray(met[c]) for c in ("id", "copies", "block"))
            vectors, leaf = unit_rows(met["vector"].chunk(0)), met["leaf"][0].as_py()
            own = [np.array(x) for x in met["leaves"].to_pylist()]
            linked = vectors @ vectors.T >= cosine
            np.fill_diagonal(linked, False)
            if met["one"][0] != met["other"][0]:
                linked &= block[:, None] != block
            before = [leaf_list[: int(np.flatnonzero(leaf_list == leaf)[0])] for leaf_list in own]
            counted = linked & (groups.common_sizes(before) == 0)
            total, root = counted @ copies, groups.roots(linked)
            some = np.flatnonzero((total > 0) | (root != np.arange(len(root))))
            if len(some):
                yield pa.RecordBatch.from_arrays([pa.array(ids[root[some]]), pa.array(ids[some]), pa.array(total[some])],
                                                 ["a", "b", "n"])

    return run


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       cosine: float = COSINE) -> DataFrame:
    """How many vectors each vector is close to, and its connected component.

    Two vectors are linked if they share a leaf and their cosine is at least ``cosine``.
    Returns ``key``, ``n_links`` (other rows linked directly, copies included),
    ``component_id`` (the smallest key reachable over links, the own one included) and
    ``kept`` (whether that is the own one).

    Vectors that are null, empty or zero, or that hold a null or a value that is not
    finite, are linked with nothing. Only vectors of equal length are compared. Every row
    is returned; one with a null key is linked with nothing, has a null component and is
    kept. Keys are integers and should not repeat. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one vector with a number of copies.
    named = valid.select("id", "vector", F.sha2(F.to_json("vector"), 256).alias("name"))
    same = tables.saved(named.select("id", "name"))
    first = same.groupBy("name").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = tables.saved(named.select("id", "vector").join(first, "id"))
    found = None
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        equal = distinct.filter(F.size("vector") == width)
        sample = equal.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        band = OVERLAP * np.sqrt((2 - 2 * cosine) / width)
        trees = fit_trees(unit_rows(sample), cosine)
        in_leaves = equal.mapInArrow(to_leaves(trees, band), "id long, copies long, leaf long, leaves array<long>, vector array<double>")
        links = groups.in_blocks(in_leaves, "leaf", "id", BLOCK).mapInArrow(leaf_links(cosine), "a long, b long, n long")
        found = links if found is None else found.union(links)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    found = tables.saved(found)
    near = found.groupBy("b").agg(F.sum("n").alias("n")).withColumnRenamed("b", "id")
    joined = groups.components(found.filter("a != b"))
    per_name = first.join(near, "id", "left").join(joined, "id", "left").select(
        "name", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    per_id = same.join(per_name, "name").select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(per_id, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return near_vector_groups(tables.read(spark, data_dir, "embeddings"))
