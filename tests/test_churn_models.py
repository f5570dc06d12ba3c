"""The learned churn probability, the backtest of the risk score and the campaign groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark.plans import churn, churn_models, churn_sql
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(churn_models.risk_score_backtest(spark, data_dir), churn_sql.RISK_SCORE_BACKTEST_SQL, data_dir)


def test_backtest_adds_up_and_knows_nothing_of_later_rows(spark, sf001):
    subs, usage = read_table(spark, sf001, "subscribers"), read_table(spark, sf001, "usage_events")
    tiers = churn_models.risk_score_backtest_of(subs, usage)
    sums = tiers.groupBy("quarter_start").agg(F.sum("customers"), F.sum("churned"))
    quarters = churn.quarterly_churn_of(subs).filter("customers_at_start > 0").drop("churn_rate_pct")
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, quarters.collect()))
    before = lambda df: sorted(map(tuple, df.filter("quarter_start <= '2022-07-01'").drop("churned", "churn_rate_pct", "churn_lift").collect()))
    earlier = churn_models.risk_score_backtest_of(subs, usage.filter(F.col("loaded_at") < dt.datetime(2022, 7, 1)))
    assert before(tiers) == before(earlier)


def test_model_beats_a_plain_guess_and_ignores_held_out_rows(spark, sf01):
    subs = read_table(spark, sf01, "subscribers")
    scored = churn_models.churn_probability_scores_of(subs)
    errors = churn_models.holdout_errors(scored, subs).first()
    assert errors.customers >= 1000 and errors.model_error <= 1.01 * errors.guess_error
    turned = subs.withColumn("churn", F.col("churn") != churn_models.is_holdout())
    again = churn_models.churn_probability_scores_of(turned.repartition(5)).select("customer_id", F.col("churn_probability").alias("again"))
    both = scored.join(again, "customer_id").agg(F.count("*"), F.max(F.abs(F.col("again") - F.col("churn_probability")))).first()
    assert both[0] == subs.count() and both[1] < 1e-6


def test_every_subscriber_gets_a_probability(spark, odd):
    subs = read_table(spark, odd, "subscribers")
    scored = churn_models.churn_probability_scores_of(subs)
    assert scored.count() == subs.count() and scored.filter("churn_probability BETWEEN 0 AND 1").count() == subs.count()
    assert churn_models.churn_probability_scores_of(subs.limit(0)).count() == 0
    one = subs.filter(churn_models.is_holdout()).limit(1)
    assert churn_models.churn_probability_scores_of(one).first().churn_probability == 0.5


def test_campaign_groups_are_stable_and_fair(spark, sf01):
    groups = churn_models.retention_campaign_groups(spark, sf01)
    for column in ("risk_tier", None):
        for r in groups.groupBy(*[column] if column else []).agg(F.count("*").alias("n"), F.count_if(F.col("campaign_group") == "control").alias("k")).collect():
            assert abs(r.k - 0.2 * r.n) <= 5 * (r.n * 0.16) ** 0.5 + 5
    later = churn_models.retention_campaign_groups(spark, sf01, as_of=dt.date(2024, 1, 1))
    moved = groups.alias("a").join(later.alias("b"), "customer_id").filter("a.campaign_group != b.campaign_group")
    assert moved.isEmpty()
    other = churn_models.retention_campaign_groups(spark, sf01, seed=7)
    assert groups.alias("a").join(other.alias("b"), "customer_id").filter("a.campaign_group != b.campaign_group").count() > 100
    with pytest.raises(ValueError):
        churn_models.retention_campaign_groups(spark, sf01, shares={"contact": 0.8, "control": 0.1})
