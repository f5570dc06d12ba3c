"""Reading the corpus tables and walking their rows in pieces of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpointed as saved, work_dir


PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder.

    Python workers on this machine or on a shared disk then find this package too,
    wherever the session was started from.
    """
    known = spark.sparkContext.environment
    if PACKAGE_FOLDER not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(x for x in (known.get("PYTHONPATH"), PACKAGE_FOLDER) if x)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder.

    Takes less disk than ``saved``, as columns are compressed, and later steps read only those they use.
    """
    folder = work_dir(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``max_bytes`` at most.

    A single longer text still comes whole, in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = byte_lengths(batch.column(column))
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        # Python workers live on from task to task, and would keep what former batches took.
        pa.default_memory_pool().release_unused()


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each UTF-8 value; null counts as empty."""
    return np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0), dtype=np.int64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a text column end to end as bytes, and the n + 1 offsets that part them."""
    lengths = byte_lengths(column)
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    joined = b"".join(x for x in column.cast(pa.binary()).to_pylist() if x)
    return np.frombuffer(joined, np.uint8), offsets
