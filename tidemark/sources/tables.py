"""Table sources and sinks.

Raw inputs are Parquet, one file or folder per table under a data folder. The
declared schemas below are used wherever rows are read as a stream or from CSV,
so that no job ever infers types.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("is_returned", T.IntegerType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

USAGE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_month", T.DateType()),
    T.StructField("calls_made", T.IntegerType()),
    T.StructField("data_gb_used", T.DecimalType(6, 2)),
    T.StructField("support_tickets", T.IntegerType()),
    T.StructField("payment_late", T.BooleanType()),
    T.StructField("plan_change", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("yyyy", T.IntegerType()),
    T.StructField("mm", T.IntegerType()),
    T.StructField("tmax_degc", T.DoubleType()),
    T.StructField("tmin_degc", T.DoubleType()),
    T.StructField("af_days", T.IntegerType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("sun_hours", T.StringType()),
])

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.BooleanType()),
    T.StructField("partner", T.BooleanType()),
    T.StructField("dependents", T.BooleanType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("phone_service", T.BooleanType()),
    T.StructField("multiple_lines", T.StringType()),
    T.StructField("internet_service", T.StringType()),
    T.StructField("online_security", T.StringType()),
    T.StructField("online_backup", T.StringType()),
    T.StructField("device_protection", T.StringType()),
    T.StructField("tech_support", T.StringType()),
    T.StructField("streaming_tv", T.StringType()),
    T.StructField("streaming_movies", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("paperless_billing", T.BooleanType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("monthly_charges", T.DecimalType(8, 2)),
    T.StructField("total_charges", T.DecimalType(10, 2)),
    T.StructField("churn", T.BooleanType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("join_date", T.DateType()),
])

SUPPORT_TICKETS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("opened_date", T.DateType()),
    T.StructField("closed_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("satisfaction_score", T.ShortType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "usage_events": USAGE_EVENTS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
    "support_tickets": SUPPORT_TICKETS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table's Parquet file in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# What absent columns of an extract hold. A null default means that the column may be missing; columns without
# any default must be there.
DEFAULTS = {
    "usage_events": {"calls_made": 0, "data_gb_used": 0, "support_tickets": 0, "payment_late": False, "plan_change": False,
                     "loaded_at": None},
    "subscribers": {"senior_citizen": False, "partner": False, "dependents": False, "phone_service": True,
                    "paperless_billing": False, "churn": False, "gender": None, "multiple_lines": None, "internet_service": None,
                    "online_security": None, "online_backup": None, "device_protection": None, "tech_support": None,
                    "streaming_tv": None, "streaming_movies": None, "contract_type": None, "payment_method": None,
                    "total_charges": None, "churn_date": None},
    "support_tickets": {"closed_date": None, "category": None, "resolution": None, "satisfaction_score": None},
}


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Every declared column by name, cast to its declared type; others are left out.

    An absent column takes its value in ``defaults``. If it has none there, the table is
    refused. Nulls of columns that are there stay null. Without ``defaults``, absent
    columns are null.
    """
    present = set(df.columns)
    if defaults is not None:
        missing = [f.name for f in schema.fields if f.name not in present and f.name not in defaults]
        if missing:
            raise ValueError(f"required columns are missing: {', '.join(missing)}")
    return df.select([
        (F.col(f"`{f.name}`") if f.name in present else F.lit((defaults or {}).get(f.name))).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def merged_extracts(extracts: list[DataFrame], name: str) -> DataFrame:
    """Extracts of the table ``name`` with differing columns as one table, absent columns at their defaults."""
    first, *others = (conform(extract, SCHEMAS[name], DEFAULTS[name]) for extract in extracts)
    for other in others:
        first = first.union(other)
    return first


# Text form of timestamps in CSV files: ISO 8601 with microseconds and offset, so a round trip is exact.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a declared schema; an empty field is missing."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV, replacing what is at ``path``.

    Text keeps its surrounding white space and timestamps their microseconds,
    so reading the file back with :func:`read_csv` gives the same rows.
    """
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, name: str, location: str,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Create the namespace if absent and make ``df`` the content of ``namespace.name``, in one step for its readers.

    The rows go into a table of their own, in a new folder below ``location``. Only when all
    are written does the view ``namespace.name`` change over to it. If the write stops before,
    the view still shows the old rows, and readers that have started keep their files. Earlier
    versions stay as ``name_v_...`` until they are dropped by whoever owns the tables.

    A new namespace is located beside the table, never in a default local warehouse folder.
    """
    base = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base.rsplit('/', 1)[0]}'")
    version, full = f"{name}_v_{uuid.uuid4().hex[:12]}", f"{namespace}.{name}"
    writer = df.write.format("parquet").option("path", f"{base}/{version}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{namespace}.{version}")
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM {namespace}.{version}")
    return full
