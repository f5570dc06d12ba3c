"""Documents that contain items of a benchmark.

The items, in parts of up to 64 words, make an inverted index with BM25 weights, scaled so
that a part scores 1 against itself. Every passage of every document is a query. The
highest weight of each term in each block of parts bounds what a passage can score there;
only blocks that can reach the threshold are scored. What is found is checked on runs of
words of the item's question and answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables
from tidemark.llm.shingles import shingle_hashes, word_hashes

PART, PASSAGE, STEP = 64, 128, 64
#: Share of a part's own score that a passage must reach.
THRESHOLD = 0.5
#: Words in a run, and the share of runs of the question, and of the answer, that must be in the passage.
RUN, OVERLAP = 3, 0.5
K1, B = 1.2, 0.75
BLOCK = 16
#: Least words of a question; a shorter first sentence takes the next one in.
QUESTION = 5


def plain(texts: pa.Array) -> pa.Array:
    """``texts`` in lower case, with one space for whatever is not a letter, mark or digit."""
    return pa.compute.replace_substring_regex(pa.compute.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")


def question_and_answer(text: str) -> tuple[str, str]:
    """The first sentence and the rest, both plain; the rest is empty if it has no run of words."""
    sentences = [x.split() for x in plain(pa.array(re.split(r"(?<=[?.!])\s+", text), pa.string())).to_pylist()]
    words, ends = sum(sentences, []), np.cumsum([len(x) for x in sentences])
    cut = next((k for k in ends.tolist() if QUESTION <= k <= len(words) - RUN), len(words))
    return " ".join(words[:cut]), " ".join(words[cut:])


def expanded(pointers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of ``rows`` in a list of lists with these pointers, and whose each is."""
    counts = pointers[rows + 1] - pointers[rows]
    owner = np.repeat(np.arange(len(rows)), counts)
    at = np.arange(counts.sum()) + np.repeat(pointers[rows] - np.r_[0, np.cumsum(counts)[:-1]], counts)
    return at, owner


class ItemIndex:
    """An inverted index of benchmark items with the highest weights of its blocks."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, ends = word_hashes(plain(pa.array(texts, pa.string())))
        cuts = [(i, a, min(a + PART, ends[i + 1])) for i in range(len(ids)) for a in range(ends[i], ends[i + 1], PART)]
        self.item = np.array([i for i, _, _ in cuts], np.int64)
        self.ids = np.array(ids, np.int64)
        self.terms, words = np.unique(hashes, return_inverse=True)
        part = np.repeat(np.arange(len(cuts)), [b - a for _, a, b in cuts])
        n, size = len(cuts), np.bincount(part, minlength=len(cuts)).astype(float)
        pairs, tf = np.unique(words * max(n, 1) + part, return_counts=True)
        term, part = pairs // max(n, 1), pairs % max(n, 1)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[part] / max(size.mean() if n else 1, 1)))
        weight /= np.bincount(part, weight, minlength=n)[part]
        self.part, self.weight = part, weight
        self.pointers = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.blocks = n // BLOCK + 1
        cells, at = np.unique(term * self.blocks + part // BLOCK, return_inverse=True)
        self.highest = np.zeros(len(cells))
        np.maximum.at(self.highest, at, weight)
        self.block, self.block_pointers = cells % self.blocks, np.searchsorted(cells // self.blocks, np.arange(len(self.terms) + 1))
        self.runs = []
        for side in zip(*map(question_and_answer, texts)):
            found, stops = shingle_hashes(pa.array(side, pa.string()), RUN)
            self.runs.append([np.unique(found[a:b]) for a, b in zip(stops[:-1], stops[1:])])

    def candidates(self, words: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, part, score) of all that reach the threshold; ``words`` are term numbers."""
        pairs = np.unique(passage * len(self.terms) + words)
        passage, words = pairs // len(self.terms), pairs % len(self.terms)
        at, owner = expanded(self.block_pointers, words)
        count = int(passage[-1]) + 1 if len(passage) else 0
        bound = np.bincount(passage[owner] * self.blocks + self.block[at], self.highest[at], minlength=count * self.blocks)
        able = bound >= THRESHOLD - 1e-9
        some = able.reshape(count, -1).any(axis=1)[passage] if count else np.zeros(0, bool)
        passage, words = passage[some], words[some]
        at, owner = expanded(self.pointers, words)
        keep = able[passage[owner] * self.blocks + self.part[at] // BLOCK]
        at, owner = at[keep], owner[keep]
        cells, cell = np.unique(passage[owner] * len(self.item) + self.part[at], return_inverse=True)
        scores = np.bincount(cell, self.weight[at], minlength=len(cells))
        best = scores >= THRESHOLD - 1e-9
        return cells[best] // len(self.item), cells[best] % len(self.item), scores[best]

    def overlaps(self, item: int, runs: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer found in sorted ``runs``; an item without an answer has 1 there."""
        own = [side[item] for side in self.runs]
        return tuple(float(np.isin(x, runs).mean()) if len(x) else 1.0 for x in own)


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """Every (document, item) where a passage of the document holds the item.

    Returns ``key``, ``item_key``, ``score`` (the highest share of the item's BM25 score),
    ``question_overlap`` and ``answer_overlap`` (shares of their three-word runs in the
    document). An item's first sentence is its question, the rest its answer. Both must
    overlap by half. Case and punctuation do not matter.

    Null and empty texts, of documents or items, match nothing. Repeated documents are
    reported each; repeated items are told apart by their keys. The benchmark has to fit
    in memory, as the index of its items is sent to every worker; documents do not.
    """
    known = items.select(F.col(item_key).cast("long"), F.col(item_text)).dropna().distinct().orderBy(item_key, item_text).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(known.column(0).to_pylist(), known.column(1).to_pylist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in tables.pieces(batches, "text", 2 << 20):
            texts = plain(part.column("text"))
            hashes, ends = word_hashes(texts)
            if not len(index.terms) or not len(hashes):
                continue
            term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
            hits = np.flatnonzero(index.terms[term] == hashes)
            doc = np.searchsorted(ends, hits, side="right") - 1
            # Passages overlap by half: each word is in the one that starts at its step and in the one before.
            steps = np.r_[0, np.cumsum(-(-np.diff(ends) // STEP) + 1)]
            one = steps[doc] + (hits - ends[doc]) // STEP + 1
            passage, _, score = found = index.candidates(np.r_[term[hits], term[hits]], np.r_[one, one - 1])
            doc, item = np.searchsorted(steps, passage, side="right") - 1, index.item[found[1]]
            rows, runs = {}, {}
            for d, i, s in zip(doc.tolist(), item.tolist(), score.tolist()):
                rows[d, i] = max(s, rows.get((d, i), 0.0))
            out = []
            for (d, i), s in rows.items():
                if d not in runs:
                    runs[d] = np.unique(shingle_hashes(texts.slice(d, 1), RUN)[0])
                question, answer = index.overlaps(i, runs[d])
                if min(question, answer) >= OVERLAP:
                    out.append((d, int(index.ids[i]), s, question, answer))
            if out:
                d, i, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(d)), pa.array(i, pa.int64()), *map(pa.array, rest)],
                                                 ["id", "item", "score", "question_overlap", "answer_overlap"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, item long, score double, question_overlap double, answer_overlap double")
    return out.withColumnsRenamed({"id": key, "item": item_key})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return contaminated(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
