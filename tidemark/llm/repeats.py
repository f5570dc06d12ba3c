"""Removal of long strings that occurred earlier, by suffix arrays.

Every 100-byte window of a text belongs to an anchor: the 24-byte string in it with the
smallest hash. Equal windows have equal anchors, so the stretches of text around equal
anchors, and only these, have to be compared. They meet by the anchor's hash. Equal
stretches are settled first; the rest go into suffix arrays, whose neighbours show which
windows occurred before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import groups, tables
from tidemark.llm.shingles import STEP, STEP_BACK, mixed

LENGTH = 100
ANCHOR = 24
#: An anchor with more different stretches than this has its windows compared one by one, by their hashes.
STRETCHES = 500
#: Windows of very frequent anchors that a task holds at a time, about.
WINDOWS = 1_000_000
SEPARATOR = 255  # not a byte of UTF-8
PLACE_BITS = np.uint64(26)
FIELDS = (("key", np.int64), ("name", np.int64), ("doc", np.int64), ("start", np.int32), ("stop", np.int32))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``string_hashes`` needs to hash any string of ``data``."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    return sums, np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP_BACK, np.uint64)])


def string_hashes(made: tuple[np.ndarray, np.ndarray], starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
    sums, back = made
    return mixed((sums[stops] - sums[starts]) * back[starts])


def anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of every ``span`` hashes in a row, found in slices whose places fit in ``PLACE_BITS``."""
    most, found = 1 << int(PLACE_BITS), []
    for start in range(0, len(grams) - span + 1, most - span + 1):
        part = grams[start:start + most]
        low = (part >> PLACE_BITS << PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - (span - width)], low[span - width:])
        found.append((low & np.uint64(most - 1)).astype(np.int64) + start)
    return np.concatenate(found)


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The stretches of all texts: anchor hash, own hash, text number, start and stop within ``data``."""
    span = length - ANCHOR + 1
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("key", "name", "text", "start", "stop")}
    made = prefix_sums(data)
    grams = string_hashes(made, slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    place = anchors(grams, span)
    # Windows that run over the end of a text do not count.
    counts = np.maximum(np.diff(ends) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(counts.sum()) + np.repeat(ends[:-1] - (np.cumsum(counts) - counts), counts)
    anchor = place[window]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, np.int64)
    start, stop = window[first], window[np.r_[first[1:], len(text)] - 1] + length if len(text) else window
    return {"key": grams[anchor[first]].view(np.int64), "name": string_hashes(made, start, stop).view(np.int64),
            "text": text[first], "start": start, "stop": stop}


def hashed(part: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """The stretches of the texts in ``part``, with their documents and places in them."""
    data, ends = tables.flat_bytes(part.column("text"))
    found = stretches(data, ends, length)
    text = found.pop("text")
    return found | {"doc": np.asarray(part.column("id"))[text], "start": found["start"] - ends[text], "stop": found["stop"] - ends[text]}


def packed(rows: dict[str, np.ndarray], which: np.ndarray) -> bytes:
    """These rows compressed, in little more than their hashes take.

    Documents are kept as steps from row to row and stops as lengths. The first bytes of all
    values of a field come first, then the second ones and so on, so that zeros meet.
    """
    part = {f: rows[f][which].astype(kind) for f, kind in FIELDS}
    part |= {"doc": np.diff(part["doc"], prepend=0), "stop": part["stop"] - part["start"]}
    raw = b"".join(v.view(np.uint8).reshape(len(which), -1).T.tobytes() for v in part.values())
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(values: list[bytes]) -> dict[str, np.ndarray]:
    size, parts = sum(np.dtype(k).itemsize for _, k in FIELDS), []
    for value in values:
        raw = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
        n, at, part = len(raw) // size, 0, {}
        for f, kind in FIELDS:
            width = np.dtype(kind).itemsize
            part[f] = np.frombuffer(raw, np.uint8, n * width, at).reshape(width, n).T.copy().view(kind)[:, 0]
            at += n * width
        parts.append(part | {"doc": np.cumsum(part["doc"]), "stop": part["start"] + part["stop"]})
    return {f: np.concatenate([p[f] for p in parts]) if parts else np.zeros(0, k) for f, k in FIELDS}


def repeated(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``rows`` sorted by anchor, stretch and place, and which of them repeat an earlier equal stretch."""
    order = np.lexsort((rows["start"], rows["doc"], rows["name"], rows["key"]))
    rows = {f: v[order] for f, v in rows.items()}
    new = np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["name"][1:] != rows["name"][:-1])]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return rows, (rows["doc"] != rows["doc"][first]) | (rows["start"] != rows["start"][first])


def dealt(length: int, parts: int):
    """Stretches of each text, packed by where their anchors meet; those that repeat within a batch are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, "text", 4 << 20):
            # Hashing takes over a hundred bytes for each byte of text, so few texts are hashed at a time.
            found = [hashed(few, length) for few in tables.pieces(iter([part]), "text", 1 << 19)]
            rows = {f: np.concatenate([x[f] for x in found]) for f, _ in FIELDS}
            if not len(rows["key"]):
                continue
            rows, again = repeated(rows)
            to = (rows["key"].view(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((rows["start"], rows["doc"], to, again))
            cuts = np.flatnonzero(np.r_[True, np.diff(to[order]) != 0, True])
            bounds = np.unique(np.r_[cuts, np.flatnonzero(np.diff(again[order].astype(int))) + 1])
            cells = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            rows |= {f: np.where(again, 0, rows[f]) for f in ("key", "name")}  # settled ones are compared no more
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(to[c[0]]) for c in cells], pa.int32()), pa.array([bool(again[c[0]]) for c in cells]),
                 pa.array([packed(rows, c) for c in cells], pa.binary())], ["part", "settled", "rows"])

    return run


def matched(most: int):
    """Repeated stretches (``other`` is 0), and those whose anchor has others (1, or 2 if it has over ``most``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = pa.Table.from_batches(batches, pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("rows", pa.binary())]))
        for part in np.unique(np.asarray(cells["part"])) if cells.num_rows else []:
            own = cells.filter(pa.compute.equal(cells["part"], int(part)))
            done = unpacked(own.filter(own["settled"])["rows"].to_pylist())
            rows, again = repeated(unpacked(own.filter(pa.compute.invert(own["settled"]))["rows"].to_pylist()))
            firsts = {f: v[~again] for f, v in rows.items()}
            different = np.r_[True, firsts["name"][1:] != firsts["name"][:-1]] | np.r_[True, firsts["key"][1:] != firsts["key"][:-1]]
            _, at = np.unique(firsts["key"], return_inverse=True)
            count = np.bincount(at, different)[at] if len(at) else np.zeros(0)
            kind = np.where(count > most, 2, 1)
            keep = count > 1
            out = {f: np.r_[done[f], rows[f][again], firsts[f][keep]] for f in ("key", "doc", "start", "stop")}
            out["key"][:len(out["key"]) - keep.sum()] = 0
            kinds = np.r_[np.zeros(len(done["key"]) + again.sum(), np.int32), kind[keep].astype(np.int32)]
            for a in range(0, len(kinds), 100_000):
                b = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(kinds[b]), *(pa.array(out[f][b]) for f in ("key", "doc", "start", "stop"))],
                                                 ["other", "key", "doc", "start", "stop"])

    return run


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed, as they are about to be moved."""
    for part in tables.pieces(batches, "text", 4 << 20):
        raw = [(t or "").encode() for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([len(x) for x in raw], pa.int64()),
             pa.array([pa.compress(x, "zstd", asbytes=True) if x else x for x in raw], pa.binary()),
             *(part.column(c) for c in part.schema.names if c == "carried")], ["id", "size", "text", *(c for c in part.schema.names if c == "carried")])


def whole(text: bytes, size: int) -> bytes:
    return pa.decompress(text, size, "zstd", asbytes=True) if size else b""


def spans_of(doc: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (doc, start, stop) of the runs that windows at these places make up."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)] if len(doc) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)][: len(first)] - 1
    return doc[first], place[first], place[last] + length


def piece_rows(doc, start, key=None, half=None, stop=None, raw=None) -> pa.RecordBatch:
    given = {"key": (key, pa.int64()), "half": (half, pa.int64()), "doc": (doc, pa.int64()), "start": (start, pa.int32()),
             "stop": (stop, pa.int32()), "bytes": (raw, pa.binary())}
    return pa.RecordBatch.from_arrays([pa.nulls(len(doc), t) if v is None else pa.array(v, t) for v, t in given.values()], list(given))


def settled_windows(windows: list[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    """The first of each group of equal windows, by its hashes, and the runs that the others make up."""
    one, half, doc, start = np.concatenate(windows, axis=1)
    order = np.lexsort((start, doc, half, one))
    one, half, doc, start = one[order], half[order], doc[order], start[order]
    new = np.r_[True, (one[1:] != one[:-1]) | (half[1:] != half[:-1])]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[first]) | (start != start[first])
    yield piece_rows(doc[new], start[new], one[new], half[new])
    runs = spans_of(doc[later], start[later], length)
    yield piece_rows(runs[0], runs[1], stop=runs[2])


def cut(length: int):
    """The bytes of stretches to compare, or for those of very frequent anchors the hashes of their windows.

    Windows that repeat within a task are settled there, so that few of a frequent passage's windows move on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: list[np.ndarray] = []
        for part in tables.pieces(batches, "text", 1 << 19):
            out = []
            for doc, size, text, wanted in zip(*(part.column(c).to_pylist() for c in ("id", "size", "text", "wanted"))):
                raw, made = whole(text, size), None
                for w in wanted:
                    if w["other"] == 1:
                        out.append((doc, w["start"], w["key"], raw[w["start"]:w["stop"]]))
                    else:
                        made = made or prefix_sums(np.frombuffer(raw, np.uint8))
                        at = np.arange(w["start"], w["stop"] - length + 1)
                        windows.append(np.stack([string_hashes(made, at, at + length).view(np.int64),
                                                 string_hashes(made, at, at + length // 2).view(np.int64), np.full(len(at), doc), at]))
            if out:
                doc, start, key, raw = zip(*out)
                yield piece_rows(doc, start, key, raw=raw)
            if sum(w.shape[1] for w in windows) > WINDOWS:
                yield from settled_windows(windows, length)
                windows = []
        if windows:
            yield from settled_windows(windows, length)

    return run


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``depth`` bytes or more, by two-stage sorting.

    Only suffixes smaller than the one after them are sorted directly. A scan over the
    first bytes then places every other suffix: it follows from the place of its successor.
    ``text`` must end with its largest byte.
    """
    n = len(text)
    change = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    after = change[np.searchsorted(change, np.arange(n))]  # the last place of each run of one byte
    smaller = np.r_[text, 0][after + 1] > text
    padded = np.r_[text, np.zeros(depth + 16, np.uint8)].astype(np.uint64)
    words = np.zeros(n + depth + 8, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:k + len(words)]
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    tied, rank = np.arange(len(direct)), words[direct]
    for offset in range(8, depth + 8, 8):
        same = np.r_[False, rank[1:] == rank[:-1]]
        open_ = same | np.r_[same[1:], False]
        if not open_.any():
            break
        group = np.cumsum(~same)[open_]
        tied = tied[open_]
        word = words[direct[tied] + offset]
        order = np.lexsort((word, group))
        direct[tied] = direct[tied][order]
        word, group = word[order], group[order]
        rank = np.cumsum(np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
    starts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(text).tolist():
        row, new = waiting[byte], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        row = [new]
        while len(new):  # a run of one byte places its own members one after the other
            new = new[new > 0] - 1
            new = new[text[new] == byte]
            row.append(new)
        row.append(direct[starts[byte]:starts[byte + 1]])
        placed = np.concatenate(row)
        out.append(placed)
        before = placed[placed > 0] - 1
        before = before[text[before] > byte]
        for other in np.unique(text[before]):
            waiting[other].append(before[text[before] == other])
    return np.concatenate(out)


def earlier_windows(pieces: list[bytes], docs: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The (doc, place) of each window of ``pieces`` that occurs at an earlier doc or place among them."""
    text = np.frombuffer(bytes([SEPARATOR]).join(pieces) + bytes([SEPARATOR]), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    order = suffix_order(text, length)
    owner = np.searchsorted(starts, order, side="right") - 1
    whole = order + length < starts[owner] + sizes[owner]
    order, owner = order[whole], owner[whole]
    # Neighbours whose common prefix is long enough hold the same window.
    near = np.arange(1, len(order))
    for k in range(length):
        near = near[text[order[near] + k] == text[order[near - 1] + k]]
    same = np.zeros(len(order), bool)
    same[near] = True
    kind = np.cumsum(~same)
    doc, place = docs[owner], places[owner] + order - starts[owner]
    by = np.lexsort((place, doc, kind))
    kind, doc, place = kind[by], doc[by], place[by]
    new = np.r_[True, kind[1:] != kind[:-1]] if len(kind) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[first]) | (place != place[first])
    return doc[later], place[later]


def compared(length: int):
    """Windows that occurred before among the stretches of an anchor, as spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def settle() -> pa.RecordBatch:
            rows = pa.concat_tables(held)
            doc, place = earlier_windows(rows["bytes"].to_pylist(), np.asarray(rows["doc"]), np.asarray(rows["start"]), length)
            doc, start, stop = spans_of(doc, place, length)
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["doc", "start", "stop"])

        for met in groups.meetings(batches, ["key"]):
            held.append(met)
            if sum(t["bytes"].nbytes for t in held[-1:]) > 1 << 20 or len(held) >= 2000:
                yield settle()
                held = []
        if held:
            yield settle()

    return run


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                    whole_characters: bool = False, most_stretches: int = STRETCHES, carried: str | None = None) -> DataFrame:
    """Every text without the bytes of strings that start earlier in the corpus.

    A byte goes if a string of ``length`` bytes covers it that also starts in a row with a
    smaller key, or earlier in the same text. Strings are judged on the texts as given and
    never cross them. Returns ``key``, ``n_bytes``, ``spans`` (the removed runs, as structs
    of start and stop in bytes) and ``kept`` (the other bytes, as binary). A cut may fall inside
    a character; with ``whole_characters`` what is left of it goes too, so that ``kept`` is text.

    ``most_stretches`` only decides how windows are compared: by suffix arrays, or by
    their hashes where more stretches than this share an anchor.

    Keys are integers. A null text counts as empty. A row with a null key is returned
    whole and not compared. Rows that share a key are taken for one text, so a row given
    twice does not lose its bytes to its copy. The column ``carried`` is returned as it is,
    which saves joining it to the texts again; all others are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), *([F.col(carried).alias("carried")] if carried else []))
    extra = [f for f in rows.schema.fields if f.name == "carried"]
    known = rows.filter("id IS NOT NULL").select("id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = known.mapInArrow(dealt(length, parts), "part int, settled boolean, rows binary")
    found = tables.written(cells.repartition(parts, "part").mapInArrow(
        matched(most_stretches), "other int, key long, doc long, start int, stop int"))
    wanted = found.filter("other > 0").groupBy(F.col("doc").alias("id")).agg(
        F.collect_list(F.struct("other", "key", "start", "stop")).alias("wanted"))
    pieces = known.mapInArrow(small, "id long, size long, text binary").join(wanted, "id").mapInArrow(
        cut(length), "key long, half long, doc long, start int, stop int, bytes binary")
    pieces = tables.written(pieces)
    by_suffixes = pieces.filter("bytes IS NOT NULL").select("key", "doc", "start", "bytes").repartition("key")
    by_suffixes = by_suffixes.sortWithinPartitions("key").mapInArrow(compared(length), "doc long, start int, stop int")
    windows = pieces.filter("half IS NOT NULL").select("key", "half", F.struct("doc", "start").alias("at"))
    by_windows = windows.withColumn("first", F.min("at").over(Window.partitionBy("key", "half"))).filter("at != first").select(
        "at.doc", "at.start", (F.col("at.start") + length).alias("stop"))
    here = pieces.filter("stop IS NOT NULL").select("doc", "start", "stop")
    spans = found.filter("other = 0").select("doc", "start", "stop").union(here).union(by_suffixes).union(by_windows)
    spans = spans.groupBy(F.col("doc").alias("id")).agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")).alias("spans"))
    texts = rows.mapInArrow(small, T.StructType([*T.StructType.fromDDL("id long, size long, text binary"), *extra]))
    out = texts.join(spans, "id", "left").mapInArrow(removed(whole_characters), T.StructType(
        [*T.StructType.fromDDL("id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"), *extra]))
    return out.withColumnsRenamed({"id": key} | ({"carried": carried} if carried else {}))


def removed(whole_characters: bool):
    """Each text without the union of its spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, "text", 1 << 20):
            runs, kept = [], []
            for size, text, spans in zip(*(part.column(c).to_pylist() for c in ("size", "text", "spans"))):
                raw, own = whole(text, size), []
                for value in sorted(set(spans or ())):
                    start, stop = value >> 32, min(value & 0xFFFFFFFF, len(raw))
                    if own and start <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], stop)
                    elif start < stop:
                        own.append({"start": start, "stop": stop})
                bounds = [0, *(x for r in own for x in (r["start"], r["stop"])), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                runs.append(own)
                kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("size"), pa.array(runs, kind), pa.array(kept, pa.binary()),
                 *(part.column(c) for c in part.schema.names if c == "carried")],
                ["id", "n_bytes", "spans", "kept", *(c for c in part.schema.names if c == "carried")])

    return run


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred earlier."""
    out = without_repeats(tables.read(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
