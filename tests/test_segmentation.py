"""Segmentation: reference SQL for the rule-based parts, laws and brute force for the rest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import sales_sql, segmentation
from tests.oracle import assert_same_rows

CASES = [
    (segmentation.label_rfm_segments, sales_sql.LABEL_RFM_SEGMENTS_SQL),
    (segmentation.segment_summary, sales_sql.SEGMENT_SUMMARY_SQL),
    (segmentation.standardized_rfm, sales_sql.STANDARDIZED_RFM_SQL),
    (segmentation.segment_histograms, sales_sql.SEGMENT_HISTOGRAMS_SQL),
    (segmentation.segment_transitions, sales_sql.SEGMENT_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, places=6)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(out))


def test_silhouette_small_example(spark):
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 1.0, 0), ("c", 4.0, 1), ("d", 5.0, 1)],
                               "customer_id string, z double, cluster int")
    got = segmentation.silhouette_score(df, columns=["z"]).first()
    assert abs(got.silhouette - 0.746032) < 1e-6 and got.exact


def test_silhouette_matches_brute_force(spark, sf001):
    got = segmentation.rfm_silhouette(spark, sf001).first()
    metrics = segmentation._metrics(spark, sf001)
    clusters = segmentation.stand_in_clusters(segmentation.rfm_scores_of(metrics)).select("customer_id", "cluster")
    pts = segmentation.standardize(metrics).join(clusters, "customer_id").toPandas()
    brute = _brute_silhouette(pts[segmentation.Z_FEATURES].to_numpy(), pts["cluster"].to_numpy())
    assert abs(got.silhouette - brute) < 1e-9 and got.customers == len(pts)


def test_silhouette_estimate_within_tolerance(spark):
    rng = np.random.default_rng(7)
    # Made-up clustered points for the test.
    rows = [(f"p{i}", float(rng.normal(c * 3, 1)), float(rng.normal(0, 1)), 0.0, int(c))
            for i, c in enumerate(rng.integers(0, 3, 3000))]
    df = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, "
                                     "z_monetary double, cluster int")
    exact = segmentation.silhouette_score(df).first()
    estimate = segmentation.silhouette_score(df, most_cells=300).first()
    assert exact.exact and not estimate.exact and abs(exact.silhouette - estimate.silhouette) < 0.01


def test_silhouette_of_skewed_clusters(spark):
    rng = np.random.default_rng(11)
    # Made-up heavy-tailed points: most close together, few far away, one cluster tiny.
    x = np.c_[rng.exponential(1, 4000), rng.lognormal(0, 1.2, 4000), rng.lognormal(0, 1.5, 4000)]
    labels = np.where(x[:, 2] > 3, 1, np.where(x[:, 0] > 4, 2, 0))
    rows = [(f"p{i}", *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, labels))]
    df = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, cluster int")
    brute = _brute_silhouette(x, labels)
    for cells, error in ((400, 0.01), (20_000, 1e-9)):
        assert abs(segmentation.silhouette_score(df, most_cells=cells).first().silhouette - brute) < error


def test_kmeans_finds_all_of_few_points(spark):
    rows = [(f"c{i}", float(i % 5), 0.0, float(i % 5 == 4) * 50) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double")
    assert len({tuple(c) for c in segmentation.kmeans_fit(df)}) == 5
    assert segmentation.kmeans_fit(df.limit(0)) == []


def test_kmeans_laws(spark, sf001):
    out = segmentation.kmeans_rfm_clusters(spark, sf001, starts=3)
    points = segmentation.standardized_rfm(spark, sf001)
    joined = out.join(points, "customer_id").toPandas()
    x = joined[segmentation.Z_FEATURES].to_numpy()
    labels = joined["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    means = np.stack([x[labels == c].mean(axis=0) for c in range(5)])
    d = np.sqrt(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2))
    assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-6)
    assert np.allclose(joined["distance"], d[np.arange(len(x)), labels], atol=1e-6)
    assert abs(joined["inertia"].iloc[0] - (d[np.arange(len(x)), labels] ** 2).sum()) < 1e-6


def test_rfm_segmentation_writes_outputs(spark, sf001, scratch):
    out = segmentation.rfm_segmentation(spark, sf001, scratch, starts=2)
    rows = out.toPandas()
    means = rows.groupby("cluster")["rfm_total"].mean().sort_index().to_numpy()
    assert all(means[i] >= means[i + 1] - 1e-9 for i in range(len(means) - 1))
    assert set(rows["segment"]) <= set(segmentation.SEGMENT_NAMES)
    assert spark.read.parquet(f"{scratch}/silhouette").first().silhouette is not None
    assert spark.read.option("header", True).csv(f"{scratch}/scored_customers").count() == len(rows)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([("a", 0, 1, 5.0), ("b", 1, 1, 5.0), ("c", 4, 1, 5.0), ("d", 5, 1, 5.0)],
                               "customer_id string, recency int, frequency int, monetary double")
    got = {r.customer_id: r for r in segmentation.standardize(df).collect()}
    assert abs(got["d"].z_recency - (5 - 2.5) / 2.0615528128088303) < 1e-12
    assert all(r.z_frequency == 0.0 and r.z_monetary == 0.0 for r in got.values())


def test_silhouette_on_sampled_points_stays_within_tolerance(spark):
    rng = np.random.default_rng(11)
    # Made-up clustered points for the test.
    labels = rng.integers(0, 3, 30000)
    rows = [(f"p{i}", float(rng.normal(c * 3, 1)), float(rng.normal(0, 1)), 0.0, int(c))
            for i, c in enumerate(labels)]
    df = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, "
                                     "z_monetary double, cluster int").repartition(8)
    exact = segmentation.silhouette_score(df, most_cells=40_000).first()
    sampled = segmentation.silhouette_score(df, most_cells=2000).first()
    assert exact.exact and not sampled.exact and sampled.customers == 30000
    assert abs(exact.silhouette - sampled.silhouette) < 0.01
