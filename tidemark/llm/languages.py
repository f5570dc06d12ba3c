"""Language identification by prediction by partial matching.

For each language a tree of byte contexts holds how often each byte followed each
context of up to three bytes. A text's code length under a language is the number of
bits that an arithmetic coder with these frozen counts would need: a byte not seen after
the longest known context costs an escape to the next shorter one. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables

ORDER = 3
#: Texts per language that the counts are taken from, about; a larger corpus is sampled.
TEXTS_PER_LANGUAGE = 3000
#: A context that occurred less often has no counts of its own.
LEAST_SEEN = 8
UNKNOWN = "und"


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each run of up to four bytes occurs in each language's texts (columns lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, "text", 4 << 20):
            langs = np.asarray(part.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                data, ends = tables.flat_bytes(part.column("text").filter(pa.array(langs == lang)))
                if not len(data):
                    continue
                grams = _grams(data, ends)
                values, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])

    return texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _grams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; before a text come zero bytes."""
    wide, place = data.astype(np.int64), np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    total = wide.copy()
    for k in range(1, ORDER + 1):
        earlier = np.r_[np.zeros(k, np.int64), wide[:-k]]
        total += np.where(place >= k, earlier, 0) << (8 * k)
    return total


class ContextTrees:
    """Code lengths in bits of every byte after every known context, for each language."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.langs = langs
        seen = np.unique(gram & 255)
        #: Bytes seen in training get symbols 1, 2, ...; all others share symbol 0.
        self.symbol = np.zeros(256, np.int64)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        width = self.width = len(seen) + 1
        parts = [self.symbol[gram >> (8 * k) & 255] for k in range(ORDER + 1)]
        # Contexts of each length, shortest first; a context's row follows from its symbols.
        self.rows, bits = np.zeros(width**ORDER, np.int32), [self._lengths(None, lang, parts[0], n, None, 1)]
        known = np.zeros(width**ORDER, np.int32)
        total = 1
        for order in range(1, ORDER + 1):
            key = sum(parts[k] * width ** (k - 1) for k in range(1, order + 1))
            keys, context = np.unique(key, return_inverse=True)
            often = np.bincount(context, n) >= LEAST_SEEN
            keys, place, use = keys[often], np.cumsum(often) - 1, often[context]
            context = place[context[use]]
            shorter = known[keys % width ** (order - 1)] if order > 1 else np.zeros(len(keys), np.int64)
            bits.append(self._lengths(context, lang[use], parts[0][use], n[use], np.concatenate(bits)[shorter], len(keys)))
            table = np.tile(known[: width ** (order - 1)] if order > 1 else np.zeros(1, np.int32), width)
            table[keys] = np.arange(total, total + len(keys))
            known[: width**order] = table
            total += len(keys)
        self.rows, self.bits = known, np.concatenate(bits).reshape(-1, len(langs)).astype(np.float32)

    def _lengths(self, context, lang, symbol, n, shorter, size: int) -> np.ndarray:
        """Bits per (context, byte, language); ``shorter`` has those after the next shorter context."""
        counts = np.zeros((size, self.width, len(self.langs)))
        np.add.at(counts, (0 if context is None else context, symbol, lang), n)
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        rest = np.full_like(counts, 8.0) if shorter is None else shorter.reshape(counts.shape)
        with np.errstate(divide="ignore", invalid="ignore"):
            said = -np.log2(counts / (total + kinds))
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
        return np.where(counts > 0, said, escape + rest)

    def code_lengths(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        out = np.zeros((len(ends) - 1, len(self.langs)))
        some = np.flatnonzero(np.diff(ends))
        if not len(some):
            return out
        symbol = self.symbol[data]
        place, context = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends)), np.zeros(len(data), np.int64)
        for k in range(1, ORDER + 1):
            earlier = np.r_[np.zeros(k, np.int64), symbol[:-k]][: len(symbol)]
            context += np.where(place >= k, earlier, self.symbol[0]) * self.width ** (k - 1)
        at = self.rows[context].astype(np.int64) * self.width + symbol
        for i in range(len(self.langs)):
            out[some, i] = np.add.reduceat(self.bits[:, i][at].astype(np.float64), ends[:-1][some])
        return out


def fit(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from rows of (text, lang); about ``per_language`` texts of each language count."""
    known = texts.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    grams = gram_counts(known.filter(drawn).select("lang", "text")).toArrow()
    names = sorted(r["lang"] for r in sizes)
    lang = np.searchsorted(names, grams["lang"].to_pylist())
    return ContextTrees(names, lang, np.asarray(grams["gram"]), np.asarray(grams["n"]))


def predict(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` (with a column ``text``) and the language of each text.

    Adds ``lang_pred`` and ``score``, the share of the best language if every one were
    equally likely beforehand. A text that is null or has no letter, and any text if no
    language was learned, gets ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in tables.pieces(batches, "text", 1 << 20):
            text = part.column("text")
            spoken = np.array([any(map(str.isalpha, t or "")) for t in text.to_pylist()])
            if model is None:
                best, score = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
            else:
                bits = model.code_lengths(*tables.flat_bytes(text))
                best = np.where(spoken, np.array(model.langs, object)[bits.argmin(axis=1)], UNKNOWN)
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                score = np.where(spoken, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(best, pa.string()), pa.array(score)],
                                             [*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "lang_pred string", "score double"])
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    trees = fit(docs.filter(~held_out).select("text", "lang"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), trees)
