"""Near-duplicate texts by b-bit MinHash.

Every text gets 128 minima of its hashed word shingles. Runs of four minima are its
bands: texts that share a band are candidates. Of each minimum only two bits are kept;
the share of equal ones, corrected for those equal by chance, estimates the similarity
of candidates by counting bits. What passes is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import groups, tables
from tidemark.llm.shingles import mixed, shingle_hashes

WORDS = 5
SIMILARITY = (75, 100)
MINIMA, BAND, BITS = 128, 4, 2
#: Standard errors by which an estimate may fall short of the similarity asked for.
MARGIN = 5.0
BLOCK = 500

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 2**32, MINIMA, np.uint32)


def least_equal_places(similarity: float) -> int:
    """Equal places that two sketches of at least this similarity have, but for odds of one in a million."""
    chance = similarity + (1 - similarity) / 2**BITS
    return int(MINIMA * chance - MARGIN * np.sqrt(MINIMA * chance * (1 - chance)))


def sketch_texts(column: pa.Array, words: int) -> dict[str, np.ndarray]:
    """Set size, two sums that name the set, bands and packed low bits of each text."""
    hashes, ends = shingle_hashes(column, words)
    n = len(ends) - 1
    size, name, other = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        own = np.unique(hashes[a:b])
        size[i], name[i], other[i] = len(own), own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)
    some = np.flatnonzero(size)
    minima = np.zeros((n, MINIMA), np.uint32)
    if len(some):
        high, starts = (hashes >> np.uint64(32)).astype(np.uint32), ends[:-1][some]
        for k in range(MINIMA):
            minima[some, k] = np.minimum.reduceat(high * FACTORS[k] + TERMS[k], starts)
    pairs = minima.astype(np.uint64)
    bands = np.zeros((n, MINIMA // BAND), np.uint64)
    for k in range(BAND):
        bands = mixed(bands + pairs[:, k::BAND] + np.arange(MINIMA // BAND, dtype=np.uint64) * np.uint64(2**33))
    low = (minima ^ (minima >> 16)) * np.uint32(0x45D9F3B) >> 13
    planes = [np.packbits((low >> b & 1).astype(np.uint8), axis=1) for b in range(BITS)]
    return {"size": size, "name": name.view(np.int64), "other": other.view(np.int64),
            "bands": bands.view(np.int64), "low": np.concatenate(planes, axis=1)}


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs`` (id, text), with what ``sketch_texts`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, "text", 1 << 20):
            s = sketch_texts(part.column("text"), words)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(s["size"]) + 1, dtype=np.int32) * (MINIMA // BAND)),
                                             pa.array(s["bands"].ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(s["size"]), pa.array(s["name"]), pa.array(s["other"]), bands,
                 pa.array([x.tobytes() for x in s["low"]], pa.binary())],
                ["id", "size", "name", "other", "bands", "low"])

    return docs.mapInArrow(run, "id long, size long, name long, other long, bands array<long>, low binary")


def likely_links(least: int):
    """Texts that share a band and have ``least`` equal places, tied to the first one of their cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = [], []
        for met in groups.meetings(batches, ["bucket", "one", "other"]):
            ids = np.asarray(met["id"])
            low = np.frombuffer(b"".join(met["low"].to_pylist()), np.uint64).reshape(len(ids), BITS, -1)
            waiting = np.ones(len(ids), bool)
            for first in range(len(ids)):
                if not waiting[first]:
                    continue
                waiting[first], edge = False, [first]
                while edge:
                    at, rest = edge.pop(), np.flatnonzero(waiting)
                    differ = np.bitwise_count(np.bitwise_or.reduce(low[rest] ^ low[at], axis=1)).sum(axis=1)
                    found = rest[MINIMA - differ.astype(int) >= least]
                    waiting[found] = False
                    edge += found.tolist()
                    one += [ids[first]] * len(found)
                    other += ids[found].tolist()
            if len(one) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["a", "b"])
                one, other = [], []
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["a", "b"])

    return run


def confirmed_links(words: int, similarity: tuple[int, int]):
    """Links between the texts that meet, by their full shingle sets; each text is tied to one it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in groups.meetings(batches, ["group", "one", "other"]):
            met = met.combine_chunks()
            ids, block = np.asarray(met["id"]), np.asarray(met["block"])
            hashes, ends = shingle_hashes(met["text"].chunk(0), words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            sizes = np.array([len(s) for s in sets], np.float64)
            common = groups.common_sizes(sets).astype(np.float64)
            union = sizes[:, None] + sizes - common
            root = groups.roots(similarity[1] * common >= similarity[0] * union)
            tied = np.flatnonzero(root != np.arange(len(root)))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(ids[root[tied]]), pa.array(ids[tied])], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                          similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The near-duplicate component of every text.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``similarity`` (a fraction given as two integers). Returns ``key``,
    ``n_shingles``, ``component_id`` (the smallest key reachable over links, the own one
    included) and ``kept`` (whether that is the own one).

    Texts of fewer words have one shingle, the whole sequence. A null or empty text has
    none and is linked with nothing. Every row is returned, repeated rows too; rows with a
    null key are linked with nothing, have a null component and are kept. Keys are
    integers. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    every = tables.saved(sketches(rows, words))
    sets = every.filter("size > 0 AND id IS NOT NULL").groupBy("size", "name", "other").agg(
        F.min(F.struct("id", "bands", "low")).alias("first")).select("size", "name", "other", "first.*")
    sets = tables.saved(sets)
    in_bands = sets.select("id", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").count().filter("count > 1").select("bucket")
    met = in_bands.join(shared, "bucket").join(sets.select("id", "low"), "id")
    likely = groups.in_blocks(tables.saved(met), "bucket", "id", 20_000).mapInArrow(
        likely_links(least_equal_places(similarity[0] / similarity[1])), "a long, b long")
    near = groups.components(likely).select("id", F.col("component").alias("group"))
    texts = tables.saved(rows.join(near, "id").dropDuplicates(["id"]))
    links = groups.in_blocks(texts, "group", "id", BLOCK).mapInArrow(
        confirmed_links(words, similarity), "a long, b long")
    joined = groups.components(links).withColumnRenamed("id", "first")
    names = sets.select("size", "name", "other", F.col("id").alias("first")).join(joined, "first", "left").select(
        "size", "name", "other", F.coalesce("component", "first").alias("component"))
    out = every.select("id", "size", "name", "other").join(names, ["size", "name", "other"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicate_groups(tables.read(spark, data_dir, "documents"))
