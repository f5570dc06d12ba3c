"""The whole churn analysis in one run, with its laws and a rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import churn, churn_report


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_covers_the_written_subscribers_and_reruns(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    first = churn_report.churn_report(spark, data_dir, target_dir=scratch).collect()
    subs = spark.table("churn.subscribers")
    totals = {s: sum(r.customers for r in first if r.section == s) for s in ("overall", "contract", "tenure", "risk")}
    assert totals == {"overall": subs.count(), "contract": subs.count(), "tenure": subs.count(), "risk": subs.filter("NOT churn").count()}
    by_contract = {r.item: (r.customers, r.churned, r.churn_rate_pct) for r in first if r.section == "contract"}
    stored = spark.table("churn.churn_by_contract")
    assert by_contract == {r.contract_type: (r.customers, r.churned, r.churn_rate_pct) for r in stored.collect()}
    assert spark.table("churn.top_churn_drivers").count() == churn.top_churn_drivers_of(subs).count()
    again = churn_report.churn_report(spark, data_dir, target_dir=scratch)
    assert sorted(again.collect(), key=str) == sorted(first, key=str)
    assert spark.table("churn.at_risk_customers").agg(F.count_distinct("customer_id"), F.count("*")).first() == (totals["risk"],) * 2
