"""The memory and disk that repeat removal takes."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tidemark.llm import repeats


def test_few_texts_are_hashed_at_a_time():
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefgh ", k=4000)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000), pa.int64()), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    cells = list(repeats.dealt(100, 8)(iter([batch])))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    rows = repeats.unpacked([x for c in cells for x in c.column("rows").to_pylist()])
    assert set(rows["doc"]) == set(range(1000)) and rows["start"].min() == 0 and rows["stop"].max() == 4000
    assert peak < 30 * 4_000_000  # bytes for each byte of text


def test_stretches_move_in_little_more_than_their_hashes_take():
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(500)]
    ids = pa.array([7 * i - 900 for i in range(500)], pa.int64())
    cells = list(repeats.dealt(100, 8)(iter([pa.RecordBatch.from_arrays([ids, pa.array(texts)], ["id", "text"])])))
    packed = [x for c in cells for x in c.column("rows").to_pylist()]
    rows = repeats.unpacked(packed)
    by_id = dict(zip(ids.to_pylist(), texts))
    want = set()
    for i, text in by_id.items():
        found = repeats.stretches(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), 100)
        want |= {(k, n, i, a, b) for k, n, a, b in zip(*(found[f].tolist() for f in ("key", "name", "start", "stop")))}
    assert set(zip(*(rows[f].tolist() for f in ("key", "name", "doc", "start", "stop")))) == want
    assert sum(map(len, packed)) < 20 * len(want)  # two hashes take 16 bytes
