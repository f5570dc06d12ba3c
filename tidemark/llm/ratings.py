"""Text quality by ordinal regression on graded ratings.

One weight per hashed word and word pair is shared by all grades; ordered thresholds part
them. The probability that a text's grade is above k is the logistic of its weighted sum
minus the k-th threshold, so a higher sum never makes a higher grade less likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables
from tidemark.llm.shingles import STEP, mixed, word_hashes

#: Rated texts that the model is fitted to, about; more are sampled.
EXAMPLES = 5000
BITS = 18
ROUNDS, RATE, PENALTY = 80, 0.2, 1e-3
#: A text is selected if it is at least this likely to have a grade above the lowest.
SELECTED = 0.5


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text and shape features: (text, feature, value)."""
    hashes, ends = word_hashes(column)
    counts = np.diff(ends)
    text = np.repeat(np.arange(len(counts)), counts)
    pairs = mixed(hashes[:-1] * STEP + hashes[1:])[text[1:] == text[:-1]] if len(hashes) else hashes
    owner = np.r_[text, text[1:][text[1:] == text[:-1]]]
    places = (np.r_[hashes, pairs] >> np.uint64(64 - BITS)).astype(np.int64)
    cells, n = np.unique(owner << BITS | places, return_counts=True)
    owner, places, value = cells >> BITS, cells & ((1 << BITS) - 1), np.log1p(n)
    value /= np.sqrt(np.bincount(owner, value**2, minlength=len(counts)))[owner]
    # Shares of letters, digits, bytes of other scripts, spaces and line ends; variety, number and length of words.
    data, bounds = tables.flat_bytes(column)
    size, each = np.maximum(np.diff(bounds), 1), np.repeat(np.arange(len(counts)), np.diff(bounds))
    kinds = [(data | 32) - np.uint8(97) < 26, data - np.uint8(48) < 10, data >= 128, data == 32, data == 10]
    shares = [np.bincount(each, k, minlength=len(counts)) / size for k in kinds]
    different = np.array([len(np.unique(hashes[a:b])) for a, b in zip(ends[:-1], ends[1:])])
    shares += [different / np.maximum(counts, 1), np.log1p(counts) / 10, size / np.maximum(counts, 1) / 20]
    shape = np.minimum(np.stack(shares, axis=1), 3)
    rows, names = np.repeat(np.arange(len(counts)), shape.shape[1]), np.tile(np.arange(shape.shape[1]), len(counts))
    return np.r_[owner, rows], np.r_[places, (1 << BITS) + names], np.r_[value, shape.ravel()]


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class GradeModel:
    """Shared weights and ordered thresholds between neighbouring grades."""

    def __init__(self, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    def above(self, column: pa.Array) -> np.ndarray:
        """The probability that each text's grade is above each grade but the highest."""
        owner, place, value = text_features(column)
        sums = np.bincount(owner, self.weights[place] * value, minlength=len(column))
        return logistic(sums[:, None] - self.thresholds)


def fit_grades(texts: pa.Array, ratings: np.ndarray) -> GradeModel | None:
    """The likeliest weights and thresholds, by gradient steps scaled per weight; None without ratings."""
    grades, grade = np.unique(ratings, return_inverse=True)
    if not len(grades):
        return None
    owner, place, value = text_features(texts)
    n, size = len(grade), (1 << BITS) + int(place.max() - (1 << BITS)) + 1
    weights, past = np.zeros(size), np.full(size, 1e-8)
    reached = np.array([(grade > k).mean() for k in range(len(grades) - 1)])
    thresholds = -np.log(reached / (1 - reached))
    limits_past = np.full(len(thresholds), 1e-8)
    for _ in range(ROUNDS):
        sums = np.bincount(owner, weights[place] * value, minlength=n)
        limits = np.r_[-np.inf, thresholds, np.inf]
        low, high = logistic(sums - limits[grade]), logistic(sums - limits[grade + 1])
        chance = np.maximum(low - high, 1e-9)
        slope = np.bincount(place, (low + high - 1)[owner] * value, minlength=size) / n + PENALTY * weights
        up = np.bincount(grade, low * (1 - low) / chance, minlength=len(grades))[1:] / n
        down = np.bincount(grade, high * (1 - high) / chance, minlength=len(grades))[:-1] / n
        past += slope**2
        weights -= RATE * slope / np.sqrt(past)
        limits_past += (up - down)**2
        thresholds = np.sort(thresholds - RATE * (up - down) / np.sqrt(limits_past))
    return GradeModel(grades, weights, thresholds)


def graded(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    """``docs`` (with a column ``text``, which is dropped) with what the model expects of each text.

    Adds ``expected_grade`` (the mean grade), ``tail_probability`` (of a grade above the
    lowest) and ``selected``. Null and empty texts are rated by their lack of words.
    Without a model all three are null. Every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in tables.pieces(batches, "text", 1 << 20):
            none = pa.nulls(part.num_rows)
            found = [none.cast(pa.float64()), none.cast(pa.float64()), none.cast(pa.bool_())]
            if model is not None:
                above = model.above(part.column("text"))
                tail = above[:, 0] if above.shape[1] else np.ones(part.num_rows)
                found = [pa.array(model.grades[0] + above @ np.diff(model.grades).astype(float)), pa.array(tail), pa.array(tail >= SELECTED)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found],
                                             [*kept, "expected_grade", "tail_probability", "selected"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        "expected_grade double, tail_probability double, selected boolean"])
    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document, learned from four fifths of the ratings."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = tables.read(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    rated = tables.read(spark, data_dir, "labels").filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("grade"))
    known = docs.filter("NOT held_out AND text IS NOT NULL").join(rated, "doc_id")
    share = min(1.0, EXAMPLES / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).orderBy("doc_id")
    rows = drawn.select("text", "grade").toArrow().combine_chunks()
    model = fit_grades(rows["text"].chunk(0), np.asarray(rows["grade"])) if len(rows) else None
    return graded(docs, model)
