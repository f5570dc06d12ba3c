"""Sources and sinks: CSV round trip with declared types, schema conformance, namespace tables."""

from __future__ import annotations

import pytest

from tidemark.sources import tables
from tidemark.sources.tables import (
    TRANSACTIONS_SCHEMA, conform, read_csv, read_table, replace_table, write_csv,
)
from tests.oracle import normalized


def test_csv_round_trip_keeps_values(spark, sf0001, scratch):
    tx = conform(read_table(spark, sf0001, "transactions"), TRANSACTIONS_SCHEMA)
    write_csv(tx, f"{scratch}/tx_csv")
    back = read_csv(spark, f"{scratch}/tx_csv", TRANSACTIONS_SCHEMA)
    assert back.schema == tx.schema
    assert normalized([tuple(r) for r in back.collect()], 9) == normalized([tuple(r) for r in tx.collect()], 9)


def test_conform_adds_missing_columns_as_typed_nulls(spark):
    df = spark.createDataFrame([("T1", "3")], "transaction_id string, quantity string")
    out = conform(df, TRANSACTIONS_SCHEMA)
    assert out.schema == TRANSACTIONS_SCHEMA
    row = out.first()
    assert row.quantity == 3 and row.revenue is None


def test_replace_table_reruns_without_duplicates(spark, sf0001, scratch):
    subs = read_table(spark, sf0001, "subscribers")
    name = replace_table(spark, subs, "profiling", "subscribers", f"{scratch}/profiling/subscribers")
    replace_table(spark, subs, "profiling", "subscribers", f"{scratch}/profiling/subscribers")
    assert spark.table(name).count() == subs.count()


def test_absent_columns_take_their_defaults(spark):
    newer = spark.createDataFrame([(2, 7, None, "x")], "customer_id long, event_id long, support_tickets int, other string")
    newer = newer.selectExpr("*", "DATE '2023-01-01' AS event_month")
    older = spark.createDataFrame([(1, 5)], "event_id long, customer_id long").selectExpr("*", "DATE '2020-01-01' AS event_month")
    rows = {r.event_id: r for r in tables.merged_extracts([older, newer], "usage_events").collect()}
    assert (rows[1].customer_id, rows[1].support_tickets, rows[1].payment_late, rows[1].loaded_at) == (5, 0, False, None)
    assert (rows[7].customer_id, rows[7].support_tickets, rows[7].calls_made) == (2, None, 0)
    with pytest.raises(ValueError, match="customer_id"):
        tables.merged_extracts([newer, older.drop("customer_id")], "usage_events")
    people = spark.createDataFrame([(1, 3, 9.5)], "customer_id long, tenure_months int, monthly_charges double").selectExpr("*", "current_date() AS join_date")
    person = tables.merged_extracts([people], "subscribers").first()
    assert person.phone_service is True and person.churn is False and person.contract_type is None


def test_stopped_replacement_leaves_the_old_rows(spark, scratch):
    replace = lambda df: replace_table(spark, df, "replacing", "numbers", f"{scratch}/replacing/numbers")
    name = replace(spark.range(5))
    started = spark.table(name)
    with pytest.raises(Exception, match="stopped half-way"):
        replace(spark.range(0, 100, 1, 4).selectExpr("IF(id = 99, raise_error('stopped half-way'), id) AS id"))
    assert spark.table(name).count() == 5
    replace(spark.range(7).selectExpr("id", "id * 2 AS twice"))
    assert spark.table(name).columns == ["id", "twice"] and spark.table(name).count() == 7
    assert started.count() == 5
