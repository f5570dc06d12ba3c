"""Structured Streaming jobs that keep the clean tables current as feed files arrive.

Every job reads its feed as a file stream with a declared schema and applies
each micro-batch with ``foreachBatch``. A batch's writes go to partitions named
after its batch id and replace whatever is there, and duplicates are found
only against rows stored by earlier batches. A batch that is replayed after a
restart therefore rewrites exactly what it wrote before: progress lives in the
checkpoint, and a restart neither loses nor repeats rows.

Copies of a sales line are exact copies, including ``loaded_at``, so the
lookup for earlier copies is limited to stored rows of the same load days.
Batches arrive in load order and each batch's files are sorted by load day, so
Parquet statistics skip the files of other days: a batch reads a few days of
ids rather than the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.functions.columns import month_start
from tidemark.operators.quality import merge_latest
from tidemark.plans.churn_tables import USAGE_VALUES
from tidemark.plans.ingest import OBSERVATION_COLUMNS, TRANSACTION_COLUMNS, clean_observations, clean_transactions
from tidemark.plans.sales import normalized_category
from tidemark.session import checkpoint_dir, checkpointed, work_dir
from tidemark.sources.tables import (
    OBSERVATIONS_SCHEMA, TRANSACTIONS_SCHEMA, USAGE_EVENTS_SCHEMA, read_table,
)


def read_feed(spark: SparkSession, source_dir: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``source_dir`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, handler, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now in as many micro-batches as the source allows, then stop.

    With ``timeout_s``, a stream that takes longer is stopped and ``TimeoutError`` raised;
    a later call with the same checkpoint goes on after its last full batch.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()


def start_continuous(stream: DataFrame, handler, checkpoint: str, every: str = "1 minute"):
    """Start a long-running stream that applies a micro-batch ``every`` interval; returns the query.

    The same handlers serve both modes: restarting a stopped query with the same
    checkpoint resumes after the last committed batch.
    """
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


# --------------------------------------------------------------------------- sales feed

class TransactionBatches:
    """Applies sales-feed micro-batches to the clean table, its quarantine and running aggregates.

    Under ``target``: ``transactions`` and ``transactions_quarantine`` (rows,
    partitioned by batch), ``daily_parts`` (lines and revenue per day and
    category) and ``customer_parts`` (last date, lines and revenue per
    customer), both over kept rows (not returned, one per transaction), and
    ``daily_revenue``, the stored daily table (partitioned by month): after each
    batch the months it touched are recomputed from all partial sums and their
    partitions replaced, so a late row updates its own day and a replay changes
    nothing.
    """

    def __init__(self, target: str):
        base = target.rstrip("/")
        self.clean, self.quarantine = f"{base}/transactions", f"{base}/transactions_quarantine"
        self.daily, self.customers = f"{base}/daily_parts", f"{base}/customer_parts"
        self.daily_table = f"{base}/daily_revenue"

    def _earlier_ids(self, spark, batch_id, load_dates):
        seen = None
        for path in (self.clean, self.quarantine):
            stored = _stored(spark, path)
            if stored is None:
                continue
            ids = (stored.filter((F.col("batch_id") < batch_id) & F.col("load_date").isin(load_dates))
                   .select("transaction_id"))
            seen = ids if seen is None else seen.unionByName(ids)
        return seen

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        rows = (batch.select(*TRANSACTION_COLUMNS).dropDuplicates(["transaction_id"])
                .withColumn("load_date", F.to_date("loaded_at")))
        load_dates = [r[0] for r in rows.select("load_date").distinct().collect()]
        seen = self._earlier_ids(spark, batch_id, load_dates)
        new = rows if seen is None else rows.join(seen, "transaction_id", "left_anti")
        new = new.transform(checkpointed)
        good, bad = clean_transactions(new.drop("load_date"))
        _write_batch(good.withColumn("load_date", F.to_date("loaded_at")).sortWithinPartitions("load_date"),
                     self.clean, batch_id)
        _write_batch(bad.withColumn("load_date", F.to_date("loaded_at")).sortWithinPartitions("load_date"),
                     self.quarantine, batch_id)
        kept = new.filter(F.col("is_returned") == 0)
        _write_batch(kept.groupBy("date", normalized_category().alias("category")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")), self.daily, batch_id)
        _write_batch(kept.groupBy("customer_id").agg(
            F.max("date").alias("last_date"), F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue").alias("monetary")), self.customers, batch_id)
        self._refresh_days(spark, kept.select("date").distinct())

    def _refresh_days(self, spark: SparkSession, touched: DataFrame) -> None:
        """Recompute the months a batch touched from all partial sums; replace those month partitions."""
        parts = _stored(spark, self.daily)
        if parts is None:
            return
        months = touched.select(month_start("date").alias("month")).distinct()
        days = (parts.withColumn("month", month_start("date")).join(months, "month", "left_semi")
                .groupBy("month", "date", "category")
                .agg(F.sum("lines").cast("bigint").alias("lines"),
                     F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
                .transform(checkpointed))
        (days.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.daily_table))

    def table(self, spark: SparkSession) -> DataFrame:
        stored = _stored(spark, self.clean)
        if stored is None:
            return spark.createDataFrame([], TRANSACTIONS_SCHEMA)
        return stored.select(*TRANSACTION_COLUMNS)

    def daily_revenue(self, spark: SparkSession) -> DataFrame:
        schema = "date date, category string, lines bigint, revenue decimal(28,2), month date"
        stored = _stored(spark, self.daily_table)
        if stored is None:
            return spark.createDataFrame([], schema).drop("month")
        return spark.read.schema(schema).parquet(self.daily_table).select("date", "category", "lines", "revenue")

    def customer_activity(self, spark: SparkSession) -> DataFrame:
        parts = _stored(spark, self.customers)
        if parts is None:
            return spark.createDataFrame([], "customer_id string, last_date date, frequency bigint, "
                                             "monetary decimal(28,2)")
        return parts.groupBy("customer_id").agg(
            F.max("last_date").alias("last_date"), F.sum("frequency").cast("bigint").alias("frequency"),
            F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(28,2)").alias("monetary"))


def ingest_transaction_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                              pattern: str = "transactions*.parquet", max_files: int | None = 1) -> TransactionBatches:
    """Run the sales-feed stream over the files available now; return the sink for reading results."""
    sink = TransactionBatches(target)
    run_available(read_feed(spark, source_dir, pattern, TRANSACTIONS_SCHEMA, max_files), sink, checkpoint)
    return sink


def _transaction_run(spark, data_dir, name):
    base = work_dir(spark, name)
    return ingest_transaction_stream(spark, data_dir, f"{base}/tables", f"{base}/checkpoint",
                                     pattern="transactions.parquet")


def stream_transactions_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed into the clean transaction table."""
    return _transaction_run(spark, data_dir, "stream-transactions").table(spark)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue per category, maintained from the sales stream."""
    return _transaction_run(spark, data_dir, "stream-daily-revenue").daily_revenue(spark)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last purchase date, purchase lines and revenue, maintained from the sales stream."""
    return _transaction_run(spark, data_dir, "stream-customer-activity").customer_activity(spark)


# --------------------------------------------------------------------------- usage feed

class UsageBatches:
    """Merges usage-report micro-batches into one current row per subscriber and month.

    The merge keeps the row with the latest ``loaded_at`` (then the largest
    ``event_id``), which does not depend on batch order, so a replayed batch
    changes nothing. Only the months a batch touches are rewritten.
    """

    def __init__(self, table: str):
        self.table_path = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("usage_month", month_start("event_month"))
        merge_latest(batch.sparkSession, keyed, self.table_path, ["customer_id", "usage_month"],
                     ["loaded_at", "event_id"], USAGE_VALUES, partition_by="usage_month")

    def table(self, spark: SparkSession) -> DataFrame:
        stored = _stored(spark, self.table_path)
        columns = ["customer_id", "usage_month", *USAGE_VALUES]
        if stored is None:
            return spark.createDataFrame([], "customer_id bigint, usage_month date, event_id bigint, "
                                             "calls_made int, data_gb_used decimal(6,2), support_tickets int, "
                                             "payment_late boolean, plan_change boolean, loaded_at timestamp")
        return stored.select(*columns)


def stream_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the usage-report stream into one current row per subscriber and month."""
    base = work_dir(spark, "stream-usage")
    sink = UsageBatches(f"{base}/usage_months")
    run_available(read_feed(spark, data_dir, "usage_events.parquet", USAGE_EVENTS_SCHEMA, 1), sink,
                  f"{base}/checkpoint")
    return sink.table(spark)


# --------------------------------------------------------------------------- observation feed

class ObservationBatches:
    """Applies station-month micro-batches to the typed observation table and its quarantine.

    Re-sent months are found against rows stored by earlier batches for the
    same stations; each batch writes only its own partitions.
    """

    def __init__(self, target: str, stations: DataFrame):
        base = target.rstrip("/")
        self.valid, self.quarantine = f"{base}/observations", f"{base}/observations_quarantine"
        self.stations = stations

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        rows = batch.dropDuplicates(["station_id", "yyyy", "mm"])
        stations = rows.select("station_id").distinct()
        seen = None
        for path in (self.valid, self.quarantine):
            stored = _stored(spark, path)
            if stored is None:
                continue
            keys = (stored.filter(F.col("batch_id") < batch_id).join(stations, "station_id", "left_semi")
                    .select("station_id", "yyyy", "mm"))
            seen = keys if seen is None else seen.unionByName(keys)
        new = rows if seen is None else rows.join(seen, ["station_id", "yyyy", "mm"], "left_anti")
        good, bad = clean_observations(new.transform(checkpointed), self.stations)
        _write_batch(good, self.valid, batch_id)
        _write_batch(bad, self.quarantine, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        stored = _stored(spark, self.valid)
        if stored is None:
            return spark.createDataFrame([], "station_id string, obs_date date, yyyy int, mm int, "
                                             "tmax_degc double, tmin_degc double, af_days int, rain_mm double, "
                                             "sun_hours double, sun_estimated boolean, sun_automatic boolean")
        return stored.select(*OBSERVATION_COLUMNS)


def stream_observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station-month records from a stream into the typed observation table."""
    base = work_dir(spark, "stream-observations")
    sink = ObservationBatches(f"{base}/tables", read_table(spark, data_dir, "stations"))
    run_available(read_feed(spark, data_dir, "observations.parquet", OBSERVATIONS_SCHEMA, 1), sink,
                  f"{base}/checkpoint")
    return sink.table(spark)
