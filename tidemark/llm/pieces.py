"""Byte-pair encoding and decoding with a SentencePiece model.

Text is cut into words at white space, which no piece of such a vocabulary crosses.
Distinct words are encoded together: their symbols lie in one flat array, every
pass finds the best-ranked pair of each word, merges it in all words at once and
closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 1_000_000
NO_PAIR = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes text exactly as the model's own library does.

    Supports byte-pair models with identity normalization, a leading space mark and
    byte fallback; any other model is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto()
        proto.ParseFromString(model)
        kinds, norm = schema.ModelProto.SentencePiece, proto.normalizer_spec
        if (proto.trainer_spec.model_type != schema.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or not norm.add_dummy_prefix or norm.remove_extra_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("needs a byte-pair model with byte fallback, a leading space and no normalization")
        self.begin, self.end = (next(i for i, p in enumerate(proto.pieces) if p.piece == name)
                                for name in (proto.trainer_spec.bos_piece, proto.trainer_spec.eos_piece))
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("a piece of this model crosses a space")
        self._bytes = np.zeros(256, np.int64)
        self._text = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self._bytes[int(p.piece[3:5], 16)] = i
                self._text[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.NORMAL:
                self._text[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == kinds.UNKNOWN:
                self._text[i] = proto.trainer_spec.unk_surface.encode()
        self._merges([p.score for p in proto.pieces], normal)
        apart = "\n" if not any("\n" in piece for piece in normal if len(piece) > 1) else ""
        self._words = re.compile(f"{apart}|{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._known: dict[str, bytes] = {}

    def _merges(self, scores: list[float], normal: dict[str, int]) -> None:
        """Tables of the symbols of single characters and of the pairs that merge."""
        symbols = dict(normal)
        for piece in normal:
            for c in piece:
                symbols.setdefault(c, len(scores) + len(symbols))
        width = max(symbols.values()) + 2
        self._char = np.full(0x110000, width - 1, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self._char[ord(piece)] = i
        order = {i: r for r, i in enumerate(sorted(normal.values(), key=lambda i: -scores[i]))}
        pairs = sorted((symbols[p[:k]], symbols[p[k:]], order[i], i)
                       for p, i in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        left, right, rank, merged = np.array(pairs, np.int64).T
        # A pair can merge everywhere in a word at once if no pair with its result ranks before it.
        first = np.full(width, NO_PAIR, np.int64)
        np.minimum.at(first, left, rank)
        np.minimum.at(first, right, rank)
        # One row of merges per left symbol, all laid into one array where they leave each other room.
        size = 1 << int(np.ceil(np.log2(4 * len(pairs) + 2 * width)))
        self._shift = np.zeros(width, np.int32)
        self._owner = np.full(size + width, -1, np.int32)
        self._rank = np.full(size + width, NO_PAIR, np.int32)
        self._merged = np.zeros(size + width, np.int32)
        starts = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
        spans = sorted(zip(starts.tolist(), [*starts[1:].tolist(), len(left)]), key=lambda x: x[0] - x[1])
        shifts = np.random.default_rng(0)
        for i, j in spans:
            shift = 0
            while (self._owner[shift + right[i:j]] >= 0).any():
                shift = int(shifts.integers(size))
            at = shift + right[i:j]
            self._shift[left[i]] = shift
            self._owner[at], self._rank[at], self._merged[at] = left[i], rank[i:j], merged[i:j]
        self._everywhere = np.ones(size + width, bool)
        self._everywhere[self._shift[left] + right] = first[merged] > rank

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self._shift[left] + right
        return np.where(self._owner[at] == left, self._rank[at], NO_PAIR)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol, place = self._char[points], np.arange(len(points), dtype=np.int32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # rank[i] is that of the pair of symbols i and i + 1; the last symbol of a word has none
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        rank[:-1] = self._pair_ranks(symbol[:-1], symbol[1:])
        rank[np.cumsum(sizes) - 1] = NO_PAIR
        done = []
        while len(symbol):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            spread = np.repeat(best, sizes)
            if (over := best == NO_PAIR).any():
                rest = spread == NO_PAIR
                done.append((place[rest], symbol[rest]))
                keep = ~rest
                place, symbol, rank, spread, sizes = place[keep], symbol[keep], rank[keep], spread[keep], sizes[~over]
                if not len(symbol):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(rank == spread)
            owner = np.searchsorted(starts, hits, side="right") - 1
            first = np.r_[True, owner[1:] != owner[:-1]]
            run = np.flatnonzero(first | np.r_[True, np.diff(hits) > 1])
            even = (np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))) % 2 == 0
            at = self._shift[symbol[hits]] + symbol[hits + 1]
            chosen = np.where(self._everywhere[at], even, first)
            hits, at, owner = hits[chosen], at[chosen], owner[chosen]
            symbol[hits] = self._merged[at]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            ends = np.zeros(len(symbol), bool)
            ends[starts + sizes - 1] = True
            last = ends[hits + 1]
            place, symbol, rank = place[keep], symbol[keep], rank[keep]
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            hits = hits - np.arange(len(hits))  # as many symbols before each have gone
            rank[hits] = NO_PAIR
            inner = hits[~last]
            rank[inner] = self._pair_ranks(symbol[inner], symbol[inner + 1])
            starts = np.cumsum(sizes) - sizes
            inner = hits[hits != starts[owner]]
            rank[inner - 1] = self._pair_ranks(symbol[inner - 1], symbol[inner])
        place, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place, kind="stable")
        place, symbol = place[order], symbol[order]
        bounds = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends = np.searchsorted(place, bounds)
        unknown = np.flatnonzero(symbol >= len(self._text))
        if len(unknown):
            parts = [chr(c).encode("utf-8", "replace") for c in points[place[unknown]]]
            counts = np.ones(len(symbol), np.int64)
            counts[unknown] = [len(x) for x in parts]
            fill = np.repeat(symbol >= len(self._text), counts)
            symbol = np.repeat(symbol, counts)
            symbol[fill] = self._bytes[np.frombuffer(b"".join(parts), np.uint8)]
            ends = np.cumsum(counts)[ends - 1]
        flat = symbol.astype("<u4").tobytes()
        ends = (4 * ends).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the begin and end ids; an empty text has only these."""
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        cut = [self._words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*cut).difference(known))
        if new:
            known.update(zip(new, self._encode_words(new)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        return [np.frombuffer(begin + b"".join(map(known.__getitem__, words)) + end, "<u4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; begin and end ids have none, and the space put first is taken off."""
        raw = b"".join(map(self._text.__getitem__, ids.tolist()))
        return raw[raw[:1] == b" ":].decode("utf-8", "replace")


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python worker."""
    return PieceCodec(model)


def encode_texts(df: DataFrame, key: str = "doc_id", text: str = "text", model: bytes | None = None) -> DataFrame:
    """Each row's key, its ids and what they decode to.

    Returns the key column, ``ids`` (binary: little-endian unsigned 32-bit integers, the
    begin and end ids included) and ``decoded`` (string). A null text counts as empty: it
    has the begin and end ids only and decodes to an empty string. Every row is kept,
    repeated ones too; other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model or model_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part in tables.pieces(batches, "text", 4 << 20):
            ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([codec.decode(i) for i in ids], pa.string())], ["key", "ids", "decoded"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of the ids and of the decoded text."""
    coded = encode_texts(tables.read(spark, data_dir, "documents"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
