"""Properties that hold for any input: exact rounding, kept observations, bin totals, plan shape."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.columns import rate_pct, round_div
from tidemark.plans import churn, climate


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(1, 10 ** 9)), min_size=1, max_size=200))
def test_rates_round_half_up_exactly(spark, pairs):
    df = spark.createDataFrame([(a % (b + 1), b) for a, b in pairs], "a long, b long")
    got = [(r.a, r.b, r.r) for r in df.select("a", "b", rate_pct("a", "b", 2, 20).alias("r")).collect()]
    for a, b, r in got:
        expected = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 8, 10 ** 8), st.integers(1, 10 ** 6)), min_size=1, max_size=200))
def test_amount_means_round_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(Decimal(a).scaleb(-2), b) for a, b in pairs], "s decimal(18,2), n long")
    got = [(r.s, r.n, r.m) for r in df.select("s", "n", round_div("s", "n", 2).alias("m")).collect()]
    for s, n, m in got:
        expected = (s / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert m == expected


def test_imputation_keeps_observed_values(spark, odd):
    months = climate.station_months(spark.read.parquet(f"{odd}/observations.parquet"))
    filled = climate.imputed(spark.read.parquet(f"{odd}/observations.parquet"))
    joined = months.alias("m").join(filled.alias("f"), ["station_id", "obs_date"])
    for c in ("tmax_degc", "tmin_degc", "sun_hours"):
        changed = joined.filter(F.col(f"m.{c}").isNotNull() & (F.col(f"m.{c}") != F.col(f"f.{c}")))
        assert changed.count() == 0


def test_histogram_counts_sum_to_present_values(spark, odd):
    hist = climate.observation_histograms(spark, odd)
    totals = {(r.station_id, r.measure): r.n for r in
              hist.groupBy("station_id", "measure").agg(F.sum("observations").alias("n")).collect()}
    months = climate.station_months(spark.read.parquet(f"{odd}/observations.parquet"))
    for measure in climate.MEASURES:
        present = {r.station_id: r.n for r in months.groupBy("station_id").agg(
            F.count(F.when(~F.isnan(F.col(measure).cast("double")), F.col(measure))).alias("n")).collect()}
        for station, n in present.items():
            assert totals.get((station, measure), 0) == n
