"""Churn jobs against reference SQL on the sample tables and on the odd copy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import churn, churn_sql, churn_tables, churn_tables_sql
from tests.oracle import assert_same_rows

CASES = [
    (churn.churn_overview, churn_sql.CHURN_OVERVIEW_SQL, None),
    (churn.churn_baseline, churn_sql.CHURN_BASELINE_SQL, None),
    (churn.churn_by_contract, churn_sql.CHURN_BY_CONTRACT_SQL, ["churn_rate_pct"]),
    (churn.churn_by_tenure, churn_sql.CHURN_BY_TENURE_SQL, ["tenure_band"]),
    (churn.monthly_churn_revenue, churn_sql.MONTHLY_CHURN_REVENUE_SQL, ["churn_month"]),
    (churn.cohort_sizes, churn_sql.COHORT_SIZES_SQL, ["cohort_month"]),
    (churn.cohort_retention, churn_sql.COHORT_RETENTION_SQL, ["cohort_month", "month_number"]),
    (churn.cohort_matrix, churn_sql.COHORT_MATRIX_SQL, ["cohort_month"]),
    (churn.at_risk_customers, churn_sql.AT_RISK_CUSTOMERS_SQL, ["customer_id"]),
    (churn.outreach_priority, churn_sql.OUTREACH_PRIORITY_SQL, ["customer_id"]),
    (churn.lift_by_contract, churn_sql.LIFT_BY_CONTRACT_SQL, ["churn_rate_pct"]),
    (churn.lift_by_internet, churn_sql.LIFT_BY_INTERNET_SQL, ["churn_rate_pct"]),
    (churn.lift_by_payment, churn_sql.LIFT_BY_PAYMENT_SQL, ["churn_rate_pct"]),
    (churn.lift_by_tech_support, churn_sql.LIFT_BY_TECH_SUPPORT_SQL, ["churn_rate_pct"]),
    (churn.lift_internet_tech_support, churn_sql.LIFT_INTERNET_TECH_SUPPORT_SQL, ["churn_rate_pct"]),
    (churn.stacked_feature_rates, churn_sql.STACKED_FEATURE_RATES_SQL, None),
    (churn.top_churn_drivers, churn_sql.TOP_CHURN_DRIVERS_SQL, ["feature", "segment"]),
    (churn.pre_churn_usage_signals, churn_sql.PRE_CHURN_USAGE_SIGNALS_SQL, None),
    (churn.support_ticket_summary, churn_sql.SUPPORT_TICKET_SUMMARY_SQL, None),
    (churn.cohort_revenue_retention, churn_sql.COHORT_REVENUE_RETENTION_SQL, ["cohort_month", "month_number"]),
    (churn.cohort_survival_curve, churn_sql.COHORT_SURVIVAL_CURVE_SQL, None),
    (churn.quarterly_churn_rates, churn_sql.QUARTERLY_CHURN_RATES_SQL, None),
    (churn_tables.describe_categorical_columns, churn_tables_sql.DESCRIBE_CATEGORICAL_COLUMNS_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql, order):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered_by=order)


def _subs(spark, rows):
    schema = ("customer_id long, churn boolean, monthly_charges decimal(8,2), contract_type string, "
              "tenure_months int, internet_service string, tech_support string, churn_date date, join_date date")
    return spark.createDataFrame(rows, schema)


def test_baseline_rounds_half_up(spark):
    rows = [(i, i < 23, None, None, 1, None, None, None, dt.date(2020, 1, 1)) for i in range(160)]
    subs = _subs(spark, rows).withColumn("monthly_charges", F.lit(1).cast("decimal(8,2)"))
    assert str(churn.churn_rate_baseline(subs).first()[0]) == "14.38"


def test_nobody_churned(spark):
    rows = [(i, False, None, "One year", 1, None, None, None, dt.date(2020, 1, 1)) for i in range(5)]
    subs = _subs(spark, rows).withColumn("monthly_charges", F.lit(10).cast("decimal(8,2)"))
    over = churn.churn_overview_of(subs).first()
    assert str(over.churn_rate_pct) == "0.00" and over.annual_revenue_lost is None
    lift = churn.feature_lift(subs, "Contract Type", "contract_type").first()
    assert lift.churn_lift is None


def test_running_revenue_puts_undated_month_last(spark):
    d = dt.date
    rows = [(1, True, None, "x", 1, None, None, d(2023, 1, 5), d(2020, 1, 1)),
            (2, True, None, "x", 1, None, None, d(2023, 2, 5), d(2020, 1, 1)),
            (3, True, None, "x", 1, None, None, None, d(2020, 1, 1))]
    subs = _subs(spark, rows).withColumn(
        "monthly_charges", F.when(F.col("customer_id") == 1, 10).when(F.col("customer_id") == 2, 20)
        .otherwise(5).cast("decimal(8,2)"))
    got = [(r.churn_month, str(r.cumulative_revenue_lost)) for r in churn.monthly_churn_revenue_of(subs).collect()]
    assert got == [(d(2023, 1, 1), "120.00"), (d(2023, 2, 1), "360.00"), (None, "420.00")]


def test_risk_score_example(spark):
    d = dt.date
    subs = _subs(spark, [(1, False, None, "Month-to-month", 3, "Fiber optic", "No", None, d(2020, 1, 1)),
                         (2, False, None, None, 3, "DSL", "Yes", None, d(2020, 1, 1))]
                 ).withColumn("monthly_charges", F.lit(50).cast("decimal(8,2)"))
    usage = spark.createDataFrame(
        [(1, 1, d(2024, 5, 1), 2, False), (2, 1, d(2024, 3, 1), 0, True), (3, 1, d(2023, 1, 1), 9, True)],
        "event_id long, customer_id long, event_month date, support_tickets int, payment_late boolean")
    got = churn.at_risk_customers_of(subs, usage, d(2024, 7, 1)).collect()
    assert got[0].customer_id == 2 and got[0].risk_score is None and got[0].risk_tier == "Low"
    assert got[1].risk_score == 96 and got[1].risk_tier == "High"


def test_tenure_bands(spark):
    from tidemark.functions.columns import tenure_band
    df = spark.createDataFrame([(3,), (4,), (24,), (25,), (-1,)], "m int")
    assert [r[0] for r in df.select(tenure_band("m")).collect()] == [
        "0–3 months", "4–6 months", "13–24 months", "24+ months", "0–3 months"]


def test_lookback_cutoff_is_inclusive_without_upper_bound(spark):
    d = dt.date
    usage = spark.createDataFrame(
        [(1, 1, d(2023, 2, 1), 1, False), (2, 1, d(2023, 3, 1), 1, False), (3, 1, d(2023, 6, 1), 1, False)],
        "event_id long, customer_id long, event_month date, support_tickets int, payment_late boolean")
    points = churn.usage_risk_points(usage, d(2023, 5, 15)).first()
    # February falls before the three-month cutoff (2023-02-15); March and June count.
    assert points.usage_points == 2 * churn.TICKET_POINTS


def test_months_between_month_starts(spark):
    from tidemark.functions.columns import months_between_starts
    d = dt.date
    df = spark.createDataFrame([(d(2023, 3, 1), d(2024, 5, 1)), (d(2023, 3, 1), d(2023, 1, 1)),
                                (d(2023, 2, 1), d(2023, 2, 15))], "a date, b date")
    assert [r[0] for r in df.select(months_between_starts("a", "b")).collect()] == [14, -2, 0]
