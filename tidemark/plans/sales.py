"""Retail sales analytics over the transaction feed.

The feed delivers some lines twice as exact copies (same ``transaction_id``).
Analyses of revenue keep non-returned lines and count each transaction once;
:func:`kept_sales` is that shared first step.

Scale notes: every job here is a scan with pushed-down filters, one
deduplicating aggregate on ``transaction_id`` (map-side combine removes local
copies before the shuffle), and small group-bys. The hot reseller account holds
a large share of rows, but no job groups by customer without partial
aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.ingest import clean_transactions
from tidemark.session import work_dir
from tidemark.sources.tables import read_csv, read_table, write_csv, TRANSACTIONS_SCHEMA

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]


def kept_sales(tx: DataFrame, columns=None) -> DataFrame:
    """Non-returned lines without copies, which share every value with the line they copy."""
    cols = list(columns) if columns else TRANSACTION_COLUMNS
    if "transaction_id" not in cols:
        cols = ["transaction_id"] + cols
    return tx.filter(F.col("is_returned") == 0).select(*cols).distinct()


def normalized_category(column: str = "category"):
    """Category text trimmed and lower-cased."""
    return F.lower(F.trim(F.col(column)))


def daily_revenue_of(tx: DataFrame, keys=()) -> DataFrame:
    """Daily net revenue and ln(1 + revenue) per series key; days without kept rows are absent."""
    kept = kept_sales(tx, ["date", "revenue", *[k for k in keys if isinstance(k, str)]])
    daily = kept.groupBy(*keys, F.col("date").alias("ds")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return daily.select(*keys, "ds", "revenue", F.log1p(F.col("revenue").cast("double")).alias("y"))


def category_seasonality_of(tx: DataFrame) -> DataFrame:
    """Revenue per category and calendar month relative to the category's mean month."""
    kept = kept_sales(tx, ["date", "category", "revenue"])
    monthly = kept.groupBy(normalized_category().alias("category"), F.month("date").alias("month")).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    mean = F.avg(F.col("revenue").cast("double")).over(Window.partitionBy("category"))
    return monthly.select("category", "month", "revenue",
                          F.when(mean != 0, F.col("revenue").cast("double") / mean).alias("seasonal_index"))


def return_rates_of(tx: DataFrame) -> DataFrame:
    """Share of lines and of their list value returned, per category and region.

    List value is price times quantity, as returned lines have no revenue. Lines without a
    price count for neither value; the share is null where all values add up to 0.
    """
    once = tx.select("transaction_id", "category", "region", "is_returned", "quantity", "unit_price").distinct()
    returned = F.col("is_returned") == 1
    value = F.col("unit_price") * F.col("quantity")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    agg = once.groupBy(normalized_category().alias("category"), F.trim("region").alias("region")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("returned_lines"),
        total(F.when(returned, F.col("quantity"))).cast("bigint").alias("units_returned"),
        total(F.when(returned, value)).cast("double").alias("returned_value"), total(value).cast("double").alias("value"))
    return agg.select("category", "region", "lines", "returned_lines",
                      (F.col("returned_lines") / F.col("lines")).alias("return_rate"), "units_returned",
                      F.when(F.col("value") != 0, F.col("returned_value") / F.col("value")).alias("returned_value_rate"))


def list_value() -> F.Column:
    """Price times quantity of a sales line, 0 if it was returned."""
    return (F.col("unit_price") * F.col("quantity") * (1 - F.col("is_returned"))).cast("decimal(28,2)")


def differing_lines_of(tx: DataFrame) -> DataFrame:
    """Valid sales lines whose revenue is not their list value, with the difference.

    Copies of a line share all values, so the others are dropped before the copies are merged.
    """
    lines, _ = clean_transactions(tx.filter(F.col("revenue") != list_value()))
    return lines.select("transaction_id", "category", "date", list_value().alias("list_value"), "revenue",
                        (F.col("revenue") - list_value()).cast("decimal(28,2)").alias("difference"))


def revenue_uplift_of(tx: DataFrame) -> DataFrame:
    """Booked revenue against list value per category and month, over the valid sales lines.

    The list value of a line is price times quantity, or 0 if it was returned.
    """
    lines, _ = clean_transactions(tx)
    agg = lines.groupBy("category", F.trunc("date", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("revenue") != list_value()).alias("differing_lines"),
        F.sum(list_value()).cast("decimal(28,2)").alias("list_revenue"), F.sum("revenue").cast("decimal(28,2)").alias("booked_revenue"))
    return agg.withColumn("uplift_ratio", F.when(F.col("list_revenue") != 0, F.col("booked_revenue").cast("double") / F.col("list_revenue").cast("double")))


def sample_transactions(tx: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, distinct ids) distinct transactions, the same for the same seed and input.

    Each id gets a seeded 64-bit hash; the n smallest hashes are kept with a
    distributed top-n (each partition keeps n rows), so the draw does not
    depend on partitioning and never sorts the whole feed.
    """
    once = tx.select(*TRANSACTION_COLUMNS).dropDuplicates(["transaction_id"])
    drawn = (once.withColumn("_h", F.xxhash64(F.lit(seed), F.col("transaction_id")))
             .orderBy("_h", "transaction_id").limit(n).drop("_h"))
    return drawn.orderBy("date", "transaction_id")


def approx_daily_customers_of(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per day and exact kept lines.

    Uses a DataSketches HLL sketch per day: it keeps exact coupons while a day
    has few buyers and switches to 2^lg_config_k registers beyond that (about
    0.8% relative error at the default), so memory per day stays bounded and
    the sketches merge across partitions.
    """
    kept = kept_sales(tx, ["date", "customer_id"])
    return kept.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
        F.count(F.lit(1)).alias("lines")).orderBy("date")


def approx_revenue_quantiles_of(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    partition, so the rank error is at most n / accuracy and every result is a
    value that occurs in the data.
    """
    kept = kept_sales(tx, ["category", "revenue"]).filter(F.col("revenue").isNotNull())
    agg = kept.groupBy(normalized_category().alias("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("category", "lines", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


# --------------------------------------------------------------------------- queries

def _tx(spark, data_dir):
    return read_table(spark, data_dir, "transactions")


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue and its log, the series the forecast is fitted on."""
    return daily_revenue_of(_tx(spark, data_dir)).orderBy("ds")


def revenue_uplift(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Booked revenue against list value per category and month; the lines that differ are written as a table."""
    tx = _tx(spark, data_dir)
    differing_lines_of(tx).write.mode("overwrite").parquet(f"{target_dir or work_dir(spark, 'revenue-uplift')}/differing_lines")
    return revenue_uplift_of(tx)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and calendar month relative to the category's mean month."""
    return category_seasonality_of(_tx(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines returned per category and region."""
    return return_rates_of(_tx(spark, data_dir))


def transaction_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42,
                       target_dir: str | None = None) -> DataFrame:
    """A reproducible sample of distinct transactions, also written as headered CSV."""
    sample = sample_transactions(_tx(spark, data_dir), n, seed)
    path = (target_dir or work_dir(spark, "transaction-sample")).rstrip("/") + "/sample_csv"
    write_csv(sample.coalesce(1), path)
    return read_csv(spark, path, sample.schema).orderBy("date", "transaction_id")


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers and exact kept lines per day."""
    return approx_daily_customers_of(_tx(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category."""
    return approx_revenue_quantiles_of(_tx(spark, data_dir))
