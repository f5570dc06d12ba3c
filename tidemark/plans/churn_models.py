"""Churn risk put to the test: a learned churn probability, the rule-based score on past quarters, campaign groups.

The learned model is a Spark ML pipeline over subscriber profiles. The backtest scores
every quarter's subscribers with what was known at its start. Campaign groups split the
scored subscribers so that the effect of retention outreach can be measured.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import months_between_starts, rate_pct, round_div, weighted_label
from tidemark.plans.churn import (
    DEFAULT_AS_OF, LATE_MONTHS, LATE_POINTS, TICKET_MONTHS, TICKET_POINTS, at_risk_customers_of, profile_points,
    risk_tier, service_end,
)
from tidemark.sources.tables import read_table

# Profile columns to learn from. Dates, tenure and total charges tell whether service has ended, so they are left out.
TEXT_FEATURES = [
    "gender", "multiple_lines", "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "contract_type", "payment_method",
]
FLAG_FEATURES = ["senior_citizen", "partner", "dependents", "phone_service", "paperless_billing"]
NUMBER_FEATURES = ["monthly_charges"]
HOLDOUT_PERCENT = 20
#: Penalty on large coefficients, which keeps rare values near the average.
PENALTY = 0.003
CAMPAIGN_SHARES = {"contact": 0.8, "control": 0.2}


# --------------------------------------------------------------------------- learned probability

def is_holdout(key: str = "customer_id") -> F.Column:
    """True for about a fifth of the keys, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < HOLDOUT_PERCENT


def profile_features(subs: DataFrame) -> DataFrame:
    """Subscriber profiles with every missing value made a value of its own."""
    texts = [F.coalesce(F.trim(c), F.lit("missing")).alias(c) for c in TEXT_FEATURES]
    flags = [F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in FLAG_FEATURES]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBER_FEATURES]
    return subs.select("customer_id", "churn", F.col("churn").cast("double").alias("label"), *texts, *flags, *numbers)


def fit_churn_model(learning: DataFrame) -> PipelineModel:
    """A logistic regression over one-hot values; rare and unseen values count as one."""
    categories = TEXT_FEATURES + FLAG_FEATURES
    indexed, encoded = [f"{c}_index" for c in categories], [f"{c}_value" for c in categories]
    return Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMBER_FEATURES, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=[*encoded, "scaled"], outputCol="features"),
        LogisticRegression(regParam=PENALTY, maxIter=100, standardization=False),
    ]).fit(learning)


def churn_probability_scores_of(subs: DataFrame) -> DataFrame:
    """Every subscriber with the learned probability that they churn.

    The model learns from the rows that are not held out. Values seen on fewer than 1 in
    1,000 of them count as ``missing``, so that misspelt values bring no columns of their
    own. Without any row to learn from, the probability is 0.5.
    """
    rows = profile_features(subs).withColumn("is_holdout", is_holdout())
    learning = rows.filter("NOT is_holdout AND label IS NOT NULL")
    values = learning.select(F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in TEXT_FEATURES))).alias("v"))
    counts = values.groupBy("v.name", "v.value").count()
    total = learning.count()
    if not total:
        return rows.select("customer_id", "churn", "is_holdout", F.lit(0.5).alias("churn_probability"))
    # At most 1,000 values a column have a thousandth of the rows.
    frequent: dict[str, list[str]] = {c: [] for c in TEXT_FEATURES}
    for r in counts.filter(F.col("count") * 1000 >= total).collect():
        frequent[r["name"]].append(r["value"])
    common = {c: F.when(F.col(c).isin(frequent[c]), F.col(c)).otherwise("missing") for c in TEXT_FEATURES}
    model = fit_churn_model(learning.withColumns(common))
    return model.transform(rows.withColumns(common)).select(
        "customer_id", "churn", "is_holdout", vector_to_array("probability")[1].alias("churn_probability"))


def holdout_errors(scored: DataFrame, subs: DataFrame) -> DataFrame:
    """Mean squared errors on the held-out rows: of the model, and of a guess by the churned share of the contract type."""
    rows = scored.join(subs.select("customer_id", "contract_type"), "customer_id").withColumn("truth", F.col("churn").cast("double"))
    learned = F.when(~F.col("is_holdout"), F.col("truth"))
    shares = rows.groupBy("contract_type").agg(F.avg(learned).alias("share")).collect()
    overall = rows.agg(F.avg(learned)).first()[0]
    guess = F.lit(overall)
    for r in shares:
        if r["share"] is not None:
            guess = F.when(F.col("contract_type").eqNullSafe(r["contract_type"]), r["share"]).otherwise(guess)
    return rows.filter("is_holdout").agg(
        F.count("*").alias("customers"), F.avg((F.col("truth") - F.col("churn_probability")) ** 2).alias("model_error"),
        F.avg((F.col("truth") - guess) ** 2).alias("guess_error"))


# --------------------------------------------------------------------------- score backtest

def quarters(first: F.Column, last: F.Column) -> F.Column:
    """The quarter starts from ``first`` to ``last``, both included; none if ``last`` comes earlier."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 3 MONTHS")))


def usage_points_by_quarter(usage: DataFrame, last: F.Column) -> DataFrame:
    """Risk points of each customer's usage as known at every quarter start: ``customer_id`` and a map ``usage_points``.

    A report serves each quarter that starts after it was loaded and whose look-back
    window still holds its month, so the reports are read once for all quarters.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    until = F.trunc(F.add_months(F.trunc("event_month", "month"), max(TICKET_MONTHS, LATE_MONTHS)), "quarter")
    telling = usage.filter("payment_late OR support_tickets != 0")
    served = telling.select("customer_id", "event_month", "support_tickets", "payment_late", F.explode(
        quarters(F.add_months(F.trunc(loaded, "quarter"), 3), F.least(until, last))).alias("quarter_start"))
    within = lambda months: F.col("event_month") >= F.add_months("quarter_start", -months)
    points = (F.coalesce(F.sum(F.when(within(TICKET_MONTHS), F.col("support_tickets"))), F.lit(0)) * TICKET_POINTS
              + F.count_if(within(LATE_MONTHS) & F.col("payment_late")) * LATE_POINTS)
    per_quarter = served.groupBy("customer_id", "quarter_start").agg(points.cast("int").alias("points"))
    return per_quarter.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("quarter_start", "points"))).alias("usage_points"))


def risk_score_backtest_of(subs: DataFrame, usage: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and those who left within the quarter, per quarter and risk tier at its start.

    Scores use the reports loaded before the quarter and the tenure reached by then.
    Subscribers meet their reports once, before they are spread over the quarters.
    """
    last = F.add_months(F.trunc(F.lit(as_of), "quarter"), -3)
    people = subs.select("customer_id", "contract_type", "internet_service", "tech_support", "join_date",
                         F.trunc(service_end(), "quarter").alias("ended"))
    known = people.join(usage_points_by_quarter(usage, last), "customer_id", "left")
    first = F.add_months(F.trunc("join_date", "quarter"), 3)
    at_start = known.select("*", F.explode(quarters(first, F.least("ended", last))).alias("quarter_start")).withColumn(
        "tenure_months", months_between_starts("join_date", "quarter_start"))
    points = F.coalesce(F.try_element_at("usage_points", F.col("quarter_start")), F.lit(0))
    scored = at_start.withColumn("risk_score", profile_points() + points)
    tiers = scored.groupBy("quarter_start", risk_tier("risk_score").alias("risk_tier")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("ended") == F.col("quarter_start")).alias("churned"))
    every = Window.partitionBy("quarter_start")
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    return tiers.withColumns({"all_customers": F.sum("customers").over(every), "all_churned": F.sum("churned").over(every)}).select(
        "quarter_start", "risk_tier", "customers", "churned", rate_pct("churned", "customers").alias("churn_rate_pct"),
        round_div(exact("churned") * exact("all_customers"), exact("customers") * exact("all_churned"), 2, 10).alias("churn_lift"))


# --------------------------------------------------------------------------- campaign groups

def retention_campaign_groups_of(at_risk: DataFrame, shares: dict[str, float] = CAMPAIGN_SHARES, seed: int = 42) -> DataFrame:
    """Each scored subscriber's campaign group, which depends on nothing but their id and the seed."""
    return at_risk.select("customer_id", "risk_tier", weighted_label("customer_id", shares, seed).alias("campaign_group"))


# --------------------------------------------------------------------------- jobs

def churn_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned churn probability of every subscriber, with a fifth of them held out to judge it."""
    return churn_probability_scores_of(read_table(spark, data_dir, "subscribers"))


def risk_score_backtest(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many subscribers of each risk tier left within the quarter they were scored for."""
    return risk_score_backtest_of(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "usage_events"), as_of)


def retention_campaign_groups(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                              shares: dict[str, float] = CAMPAIGN_SHARES, seed: int = 42) -> DataFrame:
    """A stable split of the scored subscribers into campaign groups."""
    at_risk = at_risk_customers_of(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "usage_events"), as_of)
    return retention_campaign_groups_of(at_risk, shares, seed)
