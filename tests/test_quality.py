"""Churn-table checks, loading with quarantine, and the ingest jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidemark.plans import churn_tables, churn_tables_sql
from tests.oracle import assert_same_rows

CASES = [
    (churn_tables.churn_constraint_violations, churn_tables_sql.CHURN_CONSTRAINT_VIOLATIONS_SQL),
    (churn_tables.churn_duplicate_keys, churn_tables_sql.CHURN_DUPLICATE_KEYS_SQL),
    (churn_tables.orphan_child_rows, churn_tables_sql.ORPHAN_CHILD_ROWS_SQL),
    (churn_tables.usage_month_upsert, churn_tables_sql.USAGE_MONTH_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_load_churn_tables_quarantines_and_reruns(spark, odd, scratch):
    first = {r.table_name: r for r in churn_tables.load_churn_tables_into(spark, odd, scratch).collect()}
    for row in first.values():
        assert row.rows_written + row.rows_quarantined == row.rows_read
    assert first["subscribers"].rows_quarantined > 0
    written = spark.table("churn.subscribers")
    bad_gender = written.filter(~F.col("gender").isin("Male", "Female", "Other") | F.col("gender").isNull())
    assert bad_gender.count() == 0
    usage = spark.table("churn.usage_events")
    orphans = usage.join(written.select("customer_id"), "customer_id", "left_anti")
    assert orphans.count() == 0
    quarantined = spark.table("churn.subscribers_quarantine")
    assert quarantined.filter(F.size("broken_rules") == 0).count() == 0
    again = {r.table_name: r for r in churn_tables.load_churn_tables_into(spark, odd, scratch).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in first.items()}
    assert spark.table("churn.subscribers").count() == first["subscribers"].rows_written
