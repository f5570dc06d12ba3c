"""Streaming jobs: restart and replay leave the same tables as the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import churn_tables
from tidemark.streaming import feeds
from tidemark.session import checkpoint_dir
from tests.oracle import normalized


def _rows(df, order):
    return normalized([tuple(r) for r in df.select(*order).collect()], 9)


def _land(spark, source, target, name, order_col, parts):
    """Copy a table into ``parts`` files, cut in ``order_col`` order, as a landing folder would hold them."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        (ranked.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{target}/staging_{p}"))
    return [f"{target}/staging_{p}" for p in range(1, parts + 1)]


def _publish(staged, landing, name, which):
    os.makedirs(landing, exist_ok=True)
    for p in which:
        folder = staged[p]
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, part), os.path.join(landing, f"{name}_{p:03d}.parquet"))


def test_copy_in_later_batch_adds_no_row(spark, sf001, scratch):
    checkpoint_dir(spark)
    tx = spark.read.parquet(f"{sf001}/transactions.parquet").filter("is_returned = 0").limit(5)
    sink = feeds.TransactionBatches(f"{scratch}/tables")
    sink(tx, 0)
    sink(tx.limit(2), 1)
    assert sink.table(spark).count() <= 5
    assert sink.daily_revenue(spark).agg(F.sum("lines")).first()[0] == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_usage_stream_equals_batch_upsert(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    staged = _land(spark, data_dir, scratch, "usage_events", "loaded_at", 4)
    landing = f"{scratch}/landing"
    _publish(staged, landing, "usage_events", range(0, 4))
    from tidemark.sources.tables import USAGE_EVENTS_SCHEMA
    sink = feeds.UsageBatches(f"{scratch}/usage_months")
    feeds.run_available(feeds.read_feed(spark, landing, "usage_events_*.parquet", USAGE_EVENTS_SCHEMA, 1),
                        sink, f"{scratch}/cp")
    expected = churn_tables.usage_month_rows(spark.read.parquet(f"{data_dir}/usage_events.parquet"))
    cols = ["customer_id", "usage_month", *churn_tables.USAGE_VALUES]
    assert _rows(sink.table(spark), cols) == _rows(expected, cols)


def test_slow_stream_raises_instead_of_returning(spark, scratch):
    import time

    import pytest

    from tidemark.streaming.feeds import run_available

    spark.range(5).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")
    with pytest.raises(TimeoutError):
        run_available(stream, lambda rows, batch: time.sleep(30), f"{scratch}/checkpoint", timeout_s=2)
