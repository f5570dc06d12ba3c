"""Sales and RFM jobs against reference SQL, plus worked cases for the scores."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans import sales


def _metrics(spark, values, column):
    rows = [(f"C{i:03d}", 1, 1, Decimal(1)) for i in range(len(values))]
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency long, monetary decimal(28,2)")
    vals = spark.createDataFrame([(f"C{i:03d}", v) for i, v in enumerate(values)], "customer_id string, v int")
    return df.join(vals, "customer_id").withColumn(column, F.col("v").cast(df.schema[column].dataType)).drop("v")


def test_sample_is_stable_and_exact_size(spark, sf001, odd):
    first = [r.transaction_id for r in sales.transaction_sample(spark, sf001).collect()]
    tx = spark.read.parquet(f"{sf001}/transactions.parquet").repartition(13)
    again = [r.transaction_id for r in sales.sample_transactions(tx).collect()]
    assert len(first) == 1000 and len(set(first)) == 1000 and sorted(first) == sorted(again)
    rows = {r.transaction_id: tuple(r) for r in sales.transaction_sample(spark, sf001).collect()}
    source = {r.transaction_id: tuple(r) for r in tx.filter(tx.transaction_id.isin(list(rows))).collect()}
    assert rows == source


def test_approx_daily_customers_within_five_percent(spark, sf001):
    approx = {r.date: r.customers for r in sales.approx_daily_customers(spark, sf001).collect()}
    tx = spark.read.parquet(f"{sf001}/transactions.parquet").filter("is_returned = 0")
    exact = {r.date: r.n for r in tx.groupBy("date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.category: r for r in sales.approx_revenue_quantiles(spark, sf001).collect()}
    kept = sales.kept_sales(spark.read.parquet(f"{sf001}/transactions.parquet")).filter("revenue is not null")
    for cat, row in got.items():
        vals = sorted(r[0] for r in kept.filter(F.lower(F.trim("category")) == cat).select("revenue").collect())
        n = len(vals)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_kept_sales_drops_copies_with_one_shuffle_and_no_sort(spark, sf0001):
    from tidemark.plans.sales import kept_sales
    from tidemark.sources.tables import read_table

    plan = kept_sales(read_table(spark, sf0001, "transactions"), ["date", "revenue"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortAggregate" not in plan


def test_differing_lines_are_written_once_each(spark, odd, scratch):
    months = sales.revenue_uplift(spark, odd, scratch)
    lines = spark.read.parquet(f"{scratch}/differing_lines")
    assert lines.count() == lines.select("transaction_id").distinct().count() == months.agg(F.sum("differing_lines")).first()[0]
    assert lines.filter("difference = 0 OR revenue - list_value != difference").isEmpty()
