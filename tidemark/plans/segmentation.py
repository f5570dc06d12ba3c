"""Customer segmentation on standardized RFM values: k-means, silhouette, labels, summaries.

Features are the z-scores of raw recency, frequency and monetary value (mean and
population deviation over all customers; a constant column gives 0). Clusters are fitted
by Spark ML's k-means from several starts at once; the start with the smallest
within-cluster sum of squares is kept.

Clusters are renumbered by the mean RFM total of their members, best first, and
named. For the silhouette, neighbouring customers of a cluster are merged into cells, as
small as a fixed number of cells allows; every cell is then compared with all others.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.rfm import SCORE_COLUMNS, rfm_metrics_of, rfm_scores_of
from tidemark.operators.stats import equal_width_histogram
from tidemark.session import checkpointed, work_dir
from tidemark.sources.tables import read_table, write_csv

FEATURES = ["recency", "frequency", "monetary"]
Z_FEATURES = ["z_recency", "z_frequency", "z_monetary"]
# Segment names by cluster number after renumbering (0 = highest mean RFM total).
SEGMENT_NAMES = ["Champions", "Loyal Customers", "At-Risk", "Lost", "New Customers"]


def standardize(df: DataFrame, columns=FEATURES, names=Z_FEATURES) -> DataFrame:
    """Z-scores with the population deviation; 0 for every row when a column is constant.

    The means and deviations are one global aggregate (one small job); the few
    resulting numbers are applied as literals, so the input is not re-read per
    column.
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i, (c, name) in enumerate(zip(columns, names)):
        mean = F.lit(stats[f"m{i}"]).cast("double")
        std = F.lit(stats[f"s{i}"] or 0.0).cast("double")
        z = F.when(std > 0, (F.col(c).cast("double") - mean) / std).otherwise(F.lit(0.0))
        out.append(z.alias(name))
    return df.select("customer_id", *out)


def _nearest(centers: list[list[float]], columns=Z_FEATURES) -> tuple[Column, Column]:
    """(index of the nearest center, squared distance to it) as column expressions."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, center)) for center in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    index = None
    for k in reversed(range(len(dists))):
        index = F.lit(k) if index is None else F.when(dists[k] == best, F.lit(k)).otherwise(index)
    return index, best


def kmeans_fit(points: DataFrame, k: int = 5, seed: int = 42, starts: int = 10, columns=Z_FEATURES) -> list[list[float]]:
    """Cluster centers: the best of ``starts`` k-means fits by within-cluster sum of squares.

    The fits run at the same time on one vector column. The best one is carried on until
    its centers rest, so that every point ends nearest to its own cluster's mean. A start
    that found fewer clusters than another one is never the best.
    """
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features").transform(points).select("features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if vectors.isEmpty():
            return []
        estimator = KMeans(k=k, initSteps=5, maxIter=100)

        def cost(start: int) -> tuple[int, float, int]:
            model = estimator.copy({estimator.seed: seed + start}).fit(vectors)
            return -sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost, seed + start

        with ThreadPool(starts) as pool:
            *_, best = min(pool.map(inheritable_thread_target(points.sparkSession)(cost), range(starts)))
        final = estimator.copy({estimator.seed: best, estimator.tol: 1e-10, estimator.maxIter: 1000}).fit(vectors)
        return [list(map(float, center)) for center in final.clusterCenters()]
    finally:
        vectors.unpersist()


def assign_clusters(points: DataFrame, centers: list[list[float]], columns=Z_FEATURES) -> DataFrame:
    """Cluster, Euclidean distance to its center, and the total squared distance (inertia)."""
    index, sq = _nearest(centers, columns)
    assigned = points.select("customer_id", *columns, index.cast("int").alias("cluster"), sq.alias("_sq"))
    inertia = assigned.agg(F.sum("_sq")).scalar()
    return assigned.select("customer_id", *columns, "cluster", F.sqrt("_sq").alias("distance"),
                           inertia.alias("inertia"))


def merged_cells(points: DataFrame, cluster: str, columns, most_cells: int) -> tuple[DataFrame, bool]:
    """Points of each cluster merged into about ``most_cells`` cells in all, and whether only equal points were merged.

    A cell has its cluster, number ``n`` of points, mean place ``x``, and ``spread``, the
    sum of squared distances from that place. Cells are cubes of the smallest of the tried
    sizes that gives no more cells; a size of 0 only merges equal points.
    """
    def corner(size: float) -> list[Column]:
        return [F.col(c) if not size else F.floor(F.col(c) / size) for c in columns]

    sizes = [0.0, *(2.0 ** k for k in range(-10, 12))]
    counts = points.agg(*(F.approx_count_distinct(F.xxhash64(cluster, *corner(size))).alias(f"s{i}") for i, size in enumerate(sizes))).first()
    size = next((size for i, size in enumerate(sizes) if counts[i] <= most_cells), sizes[-1])
    spread = sum(F.var_pop(c) for c in columns) * F.count("*") if size else F.lit(0.0)
    cells = points.groupBy(F.col(cluster).alias("cluster"), *(c.alias(f"k{i}") for i, c in enumerate(corner(size)))).agg(
        F.count("*").alias("n"), F.array(*(F.avg(c) for c in columns)).alias("x"), spread.alias("spread"))
    return cells.select("cluster", "n", "x", "spread"), not size


def silhouette_score(points: DataFrame, cluster: str = "cluster", columns=Z_FEATURES, most_cells: int = 20_000) -> DataFrame:
    """Mean silhouette (Euclidean) over all points.

    Points are merged into cells (:func:`merged_cells`); the mean squared distance between
    the points of two cells follows exactly from their means and spreads, and its root
    stands for their distance. The cells, whose number is bounded, are known to every task,
    and each is compared with all others. With up to ``most_cells`` different points the
    result is exact. A point alone in its cluster scores 0.

    Returns one row: silhouette (null with fewer than two clusters), customers, clusters, exact.
    """
    spark = points.sparkSession
    cells, exact = merged_cells(points, cluster, columns, most_cells)
    cells = checkpointed(cells)
    rows = cells.collect()
    labels = sorted({r["cluster"] for r in rows})
    n = np.array([r["n"] for r in rows], dtype=float)
    schema = "silhouette double, customers bigint, clusters int, exact boolean"
    if len(labels) < 2:
        return spark.createDataFrame([(None, int(n.sum()), len(labels), exact)], schema)
    x = np.array([r["x"] for r in rows])
    variance = np.array([r["spread"] for r in rows]) / n
    members = np.array([[r["cluster"] == label for label in labels] for r in rows]) * n[:, None]
    known = spark.sparkContext.broadcast((labels, x, variance, members))

    def score(batches):
        labels, x, variance, members = known.value
        sizes = members.sum(axis=0)
        for pdf in batches:
            for start in range(0, len(pdf), 256):
                part = pdf.iloc[start:start + 256]
                own, own_n, own_spread = np.searchsorted(labels, part["cluster"]), part["n"].to_numpy(float), part["spread"].to_numpy()
                at, each = np.stack(part["x"].to_list()), np.arange(len(part))
                square = sum((at[:, [k]] - x[:, k]) ** 2 for k in range(x.shape[1]))
                away = np.sqrt(square + (own_spread / own_n)[:, None] + variance) @ members
                # The own cell was counted as a whole; a point has one neighbour less there.
                within = own_n * np.sqrt(2 * own_spread / own_n)
                others = (own_n - 1) * np.sqrt(2 * own_spread / np.maximum(own_n - 1, 1))
                a = (away[each, own] - within + others) / np.maximum(sizes[own] - 1, 1)
                away = away / sizes
                away[each, own] = np.inf
                b = away.min(axis=1)
                most = np.maximum(a, b)
                s = np.where((most > 0) & (sizes[own] > 1), (b - a) / np.where(most > 0, most, 1), 0.0)
                yield pd.DataFrame({"s": s * own_n})

    total = cells.repartition(spark.sparkContext.defaultParallelism).mapInPandas(score, "s double").agg(F.sum("s")).first()[0]
    return spark.createDataFrame([(float(total / n.sum()), int(n.sum()), len(labels), exact)], schema)


def stand_in_clusters(scores: DataFrame) -> DataFrame:
    """A rule-based clustering from RFM totals: floor((rfm_total - 3) x 5 / 13), 0 to 4."""
    return scores.withColumn("cluster", F.floor((F.col("rfm_total") - 3) * 5 / 13).cast("int"))


def label_clusters(clustered: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Renumber clusters by mean rfm_total (highest first; ties to the smaller number) and name them.

    The renumbering table has one row per cluster, so it is broadcast.
    """
    order = Window.orderBy(F.col("_mean").desc(), F.col("cluster").asc())
    mapping = (clustered.groupBy("cluster").agg(F.avg("rfm_total").alias("_mean"))
               .select("cluster", (F.row_number().over(order) - 1).cast("int").alias("_new")))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_new") + 1)
    name = F.when(F.col("_new") < len(names), name)
    return (clustered.join(F.broadcast(mapping), "cluster", "inner")
            .withColumn("segment", name).drop("cluster").withColumnRenamed("_new", "cluster"))


def segment_summary_of(segmented: DataFrame) -> DataFrame:
    """Customers, mean recency, frequency and spend, revenue and its share per segment."""
    # rint goes by the double itself: 1.035 lies below the tie and gives 1.03.
    mean = lambda column: F.rint(F.avg(F.col(column).cast("double")) * 100) / 100
    agg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        mean("recency").alias("avg_recency"),
        mean("frequency").alias("avg_frequency"),
        mean("monetary").alias("avg_monetary"),
        F.bround(F.sum("monetary").cast("double"), 2).alias("total_revenue"))
    share = F.bround(F.col("total_revenue") * 100 / F.sum("total_revenue").over(Window.partitionBy()), 1)
    return agg.withColumn("revenue_pct", share).orderBy(F.col("total_revenue").desc())


def segment_histograms_of(segmented: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of recency, frequency and monetary value per segment."""
    long = segmented.select("segment", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in FEATURES
    ])).alias("p")).select("segment", "p.metric", "p.value")
    return equal_width_histogram(long, ["segment", "metric"], "value", bins, "customers")


# --------------------------------------------------------------------------- queries

def _metrics(spark, data_dir):
    return rfm_metrics_of(read_table(spark, data_dir, "transactions"))


def _stand_in_segments(spark, data_dir):
    metrics = _metrics(spark, data_dir)
    return label_clusters(stand_in_clusters(rfm_scores_of(metrics)))


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of raw recency, frequency and monetary value per customer."""
    return standardize(_metrics(spark, data_dir))


def kmeans_rfm_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                        starts: int = 10) -> DataFrame:
    """Five k-means clusters of standardized RFM values, best of ten starts."""
    points = standardize(_metrics(spark, data_dir)).transform(checkpointed)
    centers = kmeans_fit(points, k, seed, starts)
    return assign_clusters(points, centers).select("customer_id", "cluster", "distance", "inertia")


def rfm_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the rule-based RFM clustering on standardized values."""
    metrics = _metrics(spark, data_dir).transform(checkpointed)
    clusters = stand_in_clusters(rfm_scores_of(metrics)).select("customer_id", "cluster")
    points = standardize(metrics).join(clusters, "customer_id", "inner")
    return silhouette_score(points).select("silhouette", "customers", "clusters")


def label_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based clusters renumbered by mean RFM total and named."""
    return _stand_in_segments(spark, data_dir).select("customer_id", "rfm_total", "cluster", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean metrics, revenue and revenue share per rule-based segment."""
    return segment_summary_of(_stand_in_segments(spark, data_dir))


def segment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin distributions of the RFM metrics within each rule-based segment."""
    return segment_histograms_of(_stand_in_segments(spark, data_dir))


def rfm_segmentation(spark: SparkSession, data_dir: str, target_dir: str | None = None, k: int = 5,
                     seed: int = 42, starts: int = 10) -> DataFrame:
    """Score, cluster and name every customer; write the scores, the summary and the silhouette.

    Writes under ``target_dir``: ``scored_customers`` (headered CSV),
    ``segment_summary`` and ``silhouette`` (Parquet tables).
    """
    target = (target_dir or work_dir(spark, "rfm-segmentation")).rstrip("/")
    metrics = _metrics(spark, data_dir).transform(checkpointed)
    scores = rfm_scores_of(metrics)
    points = standardize(metrics).transform(checkpointed)
    centers = kmeans_fit(points, k, seed, starts)
    clusters = assign_clusters(points, centers).select("customer_id", *Z_FEATURES, "cluster")
    segmented = label_clusters(scores.join(clusters.select("customer_id", "cluster"), "customer_id", "inner"))
    segmented = segmented.select(*SCORE_COLUMNS, "cluster", "segment").transform(checkpointed)
    write_csv(segmented, f"{target}/scored_customers")
    segment_summary_of(segmented).write.mode("overwrite").parquet(f"{target}/segment_summary")
    silhouette_score(clusters).write.mode("overwrite").parquet(f"{target}/silhouette")
    return segmented


def segment_transitions_of(tx: DataFrame, months_back: int = 3) -> DataFrame:
    """Customers moving between rule-based RFM segments from an earlier snapshot to the latest one.

    The latest snapshot is the day after the last kept sale; the earlier one is
    ``months_back`` months before it, scored on the sales before that day only.
    Customers with no purchase before the earlier snapshot come from a null
    segment. Each snapshot is scored with the exact distributed quintile scores.
    """
    from tidemark.plans.sales import kept_sales

    last = kept_sales(tx, ["date"]).agg(F.max("date")).first()[0]
    if last is None:
        return tx.sparkSession.createDataFrame([], "from_segment string, to_segment string, customers bigint")
    import datetime as _dt
    latest = last + _dt.timedelta(days=1)
    month = latest.month - 1 - months_back
    earlier = latest.replace(year=latest.year + month // 12, month=month % 12 + 1, day=1)
    earlier = earlier.replace(day=min(latest.day, _month_days(earlier)))

    def segments(rows, snapshot):
        scored = rfm_scores_of(rfm_metrics_of(rows, snapshot))
        return label_clusters(stand_in_clusters(scored)).select("customer_id", "segment")

    before = segments(tx.filter(F.col("date") < F.lit(earlier)), earlier).withColumnRenamed("segment", "from_segment")
    now = segments(tx, latest).withColumnRenamed("segment", "to_segment")
    return (now.join(before, "customer_id", "left").groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("from_segment").asc_nulls_first(), "to_segment"))


def _month_days(day) -> int:
    import calendar
    return calendar.monthrange(day.year, day.month)[1]


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (segment three months ago, segment now), including new customers."""
    return segment_transitions_of(read_table(spark, data_dir, "transactions"))
