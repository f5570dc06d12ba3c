"""Toxicity of texts from their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples. Words that go with
the label weigh more. The most frequent words are in nearly all examples, so their share of
all cosines is one product of matrices. All other words have lists in an inverted index:
the examples that have the word once, those that have it twice, and so on, so that one
weight does for each of these parts. The nearest examples vote, nearer ones with more
weight.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import tables

#: Different labelled texts that the index holds, about; more are sampled.
EXAMPLES = 20_000
#: Weight of a word without any link to the label, where 1 is that of a word that decides it.
UNLINKED = 0.01
#: Weight of a component that all texts share. Texts without telling words are near each other by it.
SHARED = 0.15
NEAREST = 15
#: The most frequent words, whose weights in all examples are a matrix, texts compared at a time, and words whose lists are read at a time.
FREQUENT, TOGETHER, LISTS = 512, 256, 1000
#: Examples whose largest cosine is looked at first.
GROUP = 64
#: Cosines that differ by less count as equal.
TIE = 1e-6
WORD = re.compile(r"\w+")


class WordNumbers:
    """The number of each of many different words, counted from 0.

    Words are known by their 64-bit hashes, in a small part of a dictionary's memory. Strings
    hash differently in other processes, so this is not to be sent to them.
    """

    def __init__(self, words: Iterable[str]):
        hashes = np.fromiter(map(hash, words), np.int64)
        self._places = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._places]

    def numbers(self, words: Collection[str]) -> np.ndarray:
        """The number of each word, -1 for unknown ones."""
        if not len(self._hashes):
            return np.full(len(words), -1)
        asked = np.fromiter(map(hash, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self._hashes, asked), len(self._hashes) - 1)
        return np.where(self._hashes[at] == asked, self._places[at], -1)

    def __contains__(self, word: str) -> bool:
        return bool(self.numbers([word])[0] >= 0)

    def __getitem__(self, word: str) -> int:
        if word not in self:
            raise KeyError(word)
        return int(self.numbers([word])[0])


class ExampleIndex:
    """Labelled TF-IDF vectors, searched exactly for the nearest by cosine."""

    def __init__(self, texts: Iterable[str], labels: np.ndarray, ids: np.ndarray):
        """``texts`` are different from each other; a label is the share of its text's copies that have the label 1."""
        terms: dict[str, int] = {}
        counted = []
        for text in texts:
            counts = Counter(WORD.findall(text.lower()))
            counted.append((np.array([terms.setdefault(w, len(terms)) for w in counts], np.int32),
                            np.fromiter(counts.values(), np.int32, len(counts))))
        term, often = (np.concatenate([np.zeros(0, np.int32), *x]) for x in (zip(*counted) if counted else ((), ())))
        place = np.repeat(np.arange(len(counted), dtype=np.int32), [len(t) for t, _ in counted])
        del counted
        # Words are numbered from the most frequent on. A part of a word's list has the examples with the same count of it.
        by_df = np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable")
        part = np.argsort(by_df)[term] << 32 | often
        del term, often
        order = np.argsort(part, kind="stable")
        part, place = part[order], place[order].astype(np.min_scalar_type(len(ids)))
        del order
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        part = part[starts]
        # Only the counts are held and sent, compressed; weights follow from them on first use.
        self.strength = None
        words = " ".join(np.array(list(terms), object)[by_df])
        raw = pickle.dumps((words, np.bincount(part >> 32, minlength=len(terms)), (part & 0xFFFFFFFF).astype(np.int32),
                            np.r_[starts, len(place)].astype(np.int32), place, labels.astype(float), ids))
        self._counts = len(raw), pa.compress(raw, "zstd", asbytes=True)

    def _weigh(self) -> None:
        """Weights of all words, from the examples of each and how often they have it.

        Works on some words at a time, as every process that compares texts holds an index of its own.
        """
        size, packed = self._counts
        words, parts, often, self.starts, self.places, self.labels, self.ids = pickle.loads(
            pa.decompress(packed, size, "zstd", asbytes=True))
        self.terms, self.parts = WordNumbers(m[0] for m in WORD.finditer(words)), np.r_[0, np.cumsum(parts)]
        del words
        n, every = len(self.ids), self.labels.sum()
        self.share = float(every / max(n, 1))
        ends = self.starts[self.parts]
        df = np.diff(ends)
        bounds = np.unique(np.r_[np.searchsorted(ends, np.arange(0, len(self.places), 1 << 19)), len(df)])
        some = list(zip(bounds, bounds[1:]))
        toxic = np.concatenate([np.zeros(0), *(np.add.reduceat(self.labels[self.places[ends[a]:ends[b]]], ends[a:b] - ends[a]) for a, b in some)])
        # The correlation of a word's occurrence with the label, as far as it is above two standard errors.
        link = np.abs(toxic * n - df * every) / np.sqrt(df * (n - df + 0.5) * (every + 0.5) * (n - every + 0.5))
        self.strength = np.log((1 + n) / df) * (np.maximum(link - 2 / np.sqrt(max(n, 1)), 0) + UNLINKED)
        self.weights = (1 + np.log(often)) * np.repeat(self.strength, parts)
        squares = np.full(n, SHARED ** 2)
        for a, b in some:
            squares += self._added(np.arange(self.parts[a], self.parts[b]), self.weights[self.parts[a]:self.parts[b]] ** 2)
        self.length = np.sqrt(squares)
        self.frequent = np.zeros((FREQUENT, n), np.float32)
        for row, a, b in zip(self.frequent, self.parts, self.parts[1:]):
            row[:] = self._added(np.arange(a, b), self.weights[a:b]) / self.length

    def _added(self, parts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each example the sum of the weights of those ``parts`` of lists that it is in."""
        where, sizes = ranges(self.starts[parts], self.starts[parts + 1])
        return np.bincount(self.places[where], np.repeat(weights, sizes), len(self.ids))

    def __getstate__(self) -> tuple[int, bytes]:
        return self._counts

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self.strength, self._counts = None, state

    def cosines(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text its cosines with all examples."""
        asked, rest = np.zeros((len(texts), FREQUENT), np.float32), []
        for i, text in enumerate(texts):
            counts = Counter(WORD.findall((text or "").lower()))
            at = self.terms.numbers(counts)
            weight = (1 + np.log(np.fromiter(counts.values(), np.int64, len(counts))))[at >= 0]
            at = at[at >= 0]
            weight *= self.strength[at]
            weight /= np.sqrt(weight @ weight + SHARED ** 2)
            few = at >= FREQUENT
            asked[i, at[~few]] = weight[~few]
            rest.append((at[few], weight[few], np.sqrt(max(1 - weight @ weight, 0))))
        for row, (at, weight, shared) in zip(asked @ self.frequent, rest):
            others = np.full(len(row), shared * SHARED)
            for start in range(0, len(at), LISTS):
                words = at[start:start + LISTS]
                parts, sizes = ranges(self.parts[words], self.parts[words + 1])
                others += self._added(parts, np.repeat(weight[start:start + LISTS], sizes) * self.weights[parts])
            row += others / self.length
            yield row

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text the weighted share of toxic examples among the nearest, and the ids of these examples."""
        for places, cosines in self.nearest(texts):
            near = np.minimum(cosines, 1)
            votes = near / (1.05 - near)
            yield float((votes @ self.labels[places] + self.share) / (votes.sum() + 1)), self.ids[places].tolist()

    def nearest(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of the nearest examples, nearest first, and their cosines."""
        if self.strength is None:
            self._weigh()
        for start in range(0, len(texts), TOGETHER):
            for cosines in self.cosines(texts[start:start + TOGETHER]):
                # The largest cosines of groups of examples: as many examples as are sought are at least as near as the last of these.
                most = cosines[:len(cosines) // GROUP * GROUP].reshape(-1, GROUP).max(axis=1)
                least = np.partition(most, -NEAREST)[-NEAREST] if len(most) >= NEAREST else 0
                places = np.flatnonzero(cosines >= least - TIE)
                places = places[np.lexsort((places, -cosines[places].round(6)))][:NEAREST]
                yield places, cosines[places].astype(float)


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and how many there are of each."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), sizes


def fit(docs: DataFrame, labels: DataFrame | None = None, limit: int = EXAMPLES) -> ExampleIndex:
    """An index of labelled texts; about ``limit`` different ones if there are more.

    ``docs`` has the columns id and text, ``labels`` id and label; without ``labels``, the
    column label is in ``docs``. Equal texts are one example with their smallest id, so that
    copies do not outvote others. Texts are counted and drawn by their hashes; only those
    drawn are fetched.
    """
    named = docs.filter("text IS NOT NULL AND id IS NOT NULL").withColumn("name", F.xxhash64("text")).drop("text")
    known = (named if labels is None else named.join(labels, "id")).filter("label IS NOT NULL")
    known = tables.saved(known.groupBy("name").agg(F.min("id").alias("id"), F.avg("label").alias("label")))
    total = known.count()
    if total > limit:
        known = known.filter(F.pmod("name", F.lit(1_000_000)) < int(1_000_000 * limit / total))
    # About ``limit`` ids, so they can be known to every task.
    drawn = docs.select("id", "text", F.xxhash64("text").alias("name")).join(F.broadcast(known), ["id", "name"])
    rows = drawn.select("id", "text", "label").dropDuplicates(["id"]).toArrow().sort_by("id")
    return ExampleIndex((t.as_py() for t in rows["text"]), np.asarray(rows["label"]), np.asarray(rows["id"]))


def score(docs: DataFrame, index: ExampleIndex, with_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` and ``evidence``; the column ``text`` is only returned ``with_text``.

    ``score`` is between 0 and 1, higher if the label 1 is likelier; ``evidence`` has the
    ids of the nearest examples. A text without any word of the examples, as a null or
    empty one, is nearest to the examples with the fewest telling words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kept = [c for c in docs.columns if with_text or c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, "text", 4 << 20):
            found = list(shared.value.scores(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], [*kept, "score", "evidence"])

    fields = [docs.schema[c] for c in kept]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField("score", T.DoubleType()),
                                              T.StructField("evidence", T.ArrayType(T.LongType()))]))


def learned(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index of the labelled documents that are not held out (column ``held_out``)."""
    toxic = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return fit(docs.filter("NOT held_out").select(F.col("doc_id").alias("id"), "text"), toxic.withColumnRenamed("doc_id", "id"))


def with_held_out(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and whether the labels of that document are kept for testing."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return docs.select("doc_id", F.coalesce(fifth, F.lit(False)).alias("held_out"), "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = with_held_out(tables.read(spark, data_dir, "documents"))
    scored = score(docs, learned(docs, tables.read(spark, data_dir, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
