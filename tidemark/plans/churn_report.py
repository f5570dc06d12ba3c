"""The whole churn analysis in one run, on tables that have passed their checks.

The three raw tables are loaded first; rows that break a declared rule are set aside and count
nowhere. Every analysis is then stored as a table beside them. Each table is replaced in one
step, so a report that reads them during a rerun sees either the old or the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import rate_pct, tenure_band
from tidemark.plans import churn
from tidemark.plans.churn_tables import load_churn_tables_into
from tidemark.session import work_dir
from tidemark.sources.tables import replace_table


def headline_figures_of(subs: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Subscribers, churned ones and churn rate overall, per contract, tenure band and risk tier.

    Each subscriber counts once per section, in one aggregate. Active subscribers alone have a tier.
    """
    def item(section: str, value) -> F.Column:
        return F.struct(F.lit(section).alias("section"), value.alias("item"))

    sections = F.array(item("overall", F.lit("all")), item("contract", F.col("contract_type")),
                       item("tenure", tenure_band("tenure_months")))
    rows = subs.select("churn", F.inline(sections)).union(
        at_risk.select(F.lit(False), F.lit("risk"), "risk_tier"))
    counted = rows.groupBy("section", "item").agg(F.count(F.lit(1)).alias("customers"), F.count_if("churn").alias("churned"))
    return counted.withColumn("churn_rate_pct", rate_pct("churned", "customers"))


def churn_report_into(spark: SparkSession, data_dir: str, target_dir: str, as_of=churn.DEFAULT_AS_OF,
                      namespace: str = "churn") -> DataFrame:
    """Load the churn tables, store every analysis of them in ``namespace`` and return the headline figures."""
    load_churn_tables_into(spark, data_dir, target_dir, namespace)
    subs, usage = spark.table(f"{namespace}.subscribers"), spark.table(f"{namespace}.usage_events")
    analyses = {
        "churn_overview": churn.churn_overview_of(subs),
        "churn_by_contract": churn.churn_by_contract_of(subs),
        "churn_by_tenure": churn.churn_by_tenure_of(subs),
        "monthly_churn_revenue": churn.monthly_churn_revenue_of(subs),
        "cohort_retention": churn.cohort_retention_of(subs, usage),
        "top_churn_drivers": churn.top_churn_drivers_of(subs),
        "at_risk_customers": churn.at_risk_customers_of(subs, usage, as_of),
    }
    for name, result in analyses.items():
        replace_table(spark, result, namespace, name, f"{target_dir.rstrip('/')}/{name}")
    return headline_figures_of(subs, spark.table(f"{namespace}.at_risk_customers"))


def churn_report(spark: SparkSession, data_dir: str, as_of=churn.DEFAULT_AS_OF, target_dir: str | None = None) -> DataFrame:
    """Headline churn figures of the validated tables; all analyses are stored as tables of the ``churn`` namespace."""
    return churn_report_into(spark, data_dir, target_dir or work_dir(spark, "churn-report"), as_of)
