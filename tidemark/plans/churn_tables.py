"""Typed churn tables: declared rules, loading with quarantine, and key checks.

The subscriber, usage and ticket tables carry declared types, a primary key, a
reference from usage and tickets to subscribers, and value rules (lists, ranges
and text lengths). :func:`load_churn_tables_into` enforces them: rows that break
a rule go to a quarantine table together with the names of the rules they break;
the rest are written unchanged. :func:`churn_constraint_violations` only counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start
from tidemark.operators.quality import (
    Rule, duplicate_keys, flag_rules, orphan_rows, violation_counts, latest_per_key, merge_latest,
)
from tidemark.operators.stats import describe_categories
from tidemark.session import work_dir
from tidemark.sources.tables import (
    DEFAULTS, SUBSCRIBERS_SCHEMA, SUPPORT_TICKETS_SCHEMA, USAGE_EVENTS_SCHEMA, conform, merged_extracts, read_table,
    replace_table,
)

# Allowed values of the list rules.
GENDERS = ["Male", "Female", "Other"]
INTERNET_SERVICES = ["DSL", "Fiber optic", "None"]
CONTRACT_TYPES = ["Month-to-month", "One year", "Two year"]
RESOLUTIONS = ["Resolved", "Unresolved", "Escalated"]
# Service columns limited to 30 characters.
SERVICE_COLUMNS = ["multiple_lines", "online_security", "online_backup", "device_protection",
                   "tech_support", "streaming_tv", "streaming_movies"]


def _longer(column: str, limit: int):
    return F.char_length(F.col(column)) > limit


def subscriber_rules() -> list[Rule]:
    """Declared value rules of the subscriber table."""
    c = F.col
    return [
        ("gender_not_null", c("gender").isNull()),
        ("gender_in_list", ~c("gender").isin(*GENDERS)),
        ("tenure_non_negative", c("tenure_months") < 0),
        ("charges_non_negative", c("monthly_charges") < 0),
        ("internet_in_list", ~c("internet_service").isin(*INTERNET_SERVICES)),
        ("contract_in_list", ~c("contract_type").isin(*CONTRACT_TYPES)),
        ("gender_length_10", _longer("gender", 10)),
        ("service_length_30", F.greatest(*[F.coalesce(_longer(s, 30), F.lit(False)) for s in SERVICE_COLUMNS])),
        ("internet_length_20", _longer("internet_service", 20)),
        ("contract_length_20", _longer("contract_type", 20)),
        ("payment_length_40", _longer("payment_method", 40)),
    ]


def usage_rules() -> list[Rule]:
    """Declared not-null rules of the usage table."""
    return [("customer_not_null", F.col("customer_id").isNull()),
            ("event_month_not_null", F.col("event_month").isNull())]


def ticket_rules() -> list[Rule]:
    """Declared value rules of the ticket table."""
    c = F.col
    return [
        ("opened_not_null", c("opened_date").isNull()),
        ("resolution_in_list", ~c("resolution").isin(*RESOLUTIONS)),
        ("score_1_to_5", ~c("satisfaction_score").between(1, 5)),
        ("category_length_50", _longer("category", 50)),
    ]


def constraint_violations_of(subs: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """Violations and rows checked per table and rule, including rules nobody breaks."""
    return (violation_counts(subs, "subscribers", subscriber_rules())
            .unionByName(violation_counts(usage, "usage_events", usage_rules()))
            .unionByName(violation_counts(tickets, "support_tickets", ticket_rules())))


def churn_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared rule of the churn tables, without changing any data."""
    return constraint_violations_of(read_table(spark, data_dir, "subscribers"),
                                    read_table(spark, data_dir, "usage_events"),
                                    read_table(spark, data_dir, "support_tickets"))


def duplicate_keys_of(subs: DataFrame, usage: DataFrame, tickets: DataFrame, tx: DataFrame) -> DataFrame:
    """Repeated or missing key values of the churn tables and the sales feed."""
    usage_natural = F.concat(F.col("customer_id").cast("string"), F.lit("|"),
                             F.date_format(month_start("event_month"), "yyyy-MM-dd"))
    return (duplicate_keys(subs, "subscribers", "customer_id", F.col("customer_id").cast("string"))
            .unionByName(duplicate_keys(usage, "usage_events", "event_id", F.col("event_id").cast("string")))
            .unionByName(duplicate_keys(tickets, "support_tickets", "ticket_id", F.col("ticket_id").cast("string")))
            .unionByName(duplicate_keys(tx, "transactions", "transaction_id", F.col("transaction_id")))
            .unionByName(duplicate_keys(usage, "usage_events", "customer_id|event_month", usage_natural)))


def churn_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that repeat or are missing in the churn tables and the sales feed."""
    return duplicate_keys_of(*(read_table(spark, data_dir, t) for t in
                               ("subscribers", "usage_events", "support_tickets", "transactions")))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage reports, tickets and sales whose customer reference has no parent row."""
    subs = read_table(spark, data_dir, "subscribers")
    return (orphan_rows(read_table(spark, data_dir, "usage_events"), subs, "usage_events", "event_id",
                        "customer_id", "customer_id")
            .unionByName(orphan_rows(read_table(spark, data_dir, "support_tickets"), subs, "support_tickets",
                                     "ticket_id", "customer_id", "customer_id"))
            .unionByName(orphan_rows(read_table(spark, data_dir, "transactions"),
                                     read_table(spark, data_dir, "retail_customers"), "transactions",
                                     "transaction_id", "customer_id", "customer_id")))


# --------------------------------------------------------------------------- loading

def _with_key_flags(df: DataFrame, key: str) -> tuple[DataFrame, list[Rule]]:
    """Primary-key rules: the key is present and occurs once.

    Repeated keys come from a grouped count (combined map-side, so even a key
    holding a large share of the rows is counted in parallel) joined back to
    the rows; no window gathers a key's rows into one task.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select(key, F.lit(True).alias(f"_{key}_repeated")))
    flagged = df.join(repeated, key, "left").select(*df.columns, f"_{key}_repeated")
    rules = [(f"{key}_not_null", F.col(key).isNull()), (f"{key}_unique", F.col(f"_{key}_repeated"))]
    return flagged, rules


def _split(flagged: DataFrame):
    """(valid rows, quarantined rows) of a flagged table, which stays persisted while both are written."""
    from pyspark import StorageLevel
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    ok = F.size("broken_rules") == 0
    return flagged.filter(ok).drop("broken_rules"), flagged.filter(~ok), flagged


def load_churn_tables_into(spark: SparkSession, data_dir: str, target_dir: str,
                           namespace: str = "churn") -> DataFrame:
    """Cast, check and write the three churn tables and their quarantines; return row counts.

    Usage rows and tickets must reference a subscriber that was written, so the
    subscriber table is written first and read back for the reference check (a
    semi join). A rerun replaces every table rather than appending.
    """
    raw = {
        "subscribers": conform(read_table(spark, data_dir, "subscribers"), SUBSCRIBERS_SCHEMA, DEFAULTS["subscribers"]),
        "usage_events": conform(read_table(spark, data_dir, "usage_events"), USAGE_EVENTS_SCHEMA, DEFAULTS["usage_events"]),
        "support_tickets": conform(read_table(spark, data_dir, "support_tickets"), SUPPORT_TICKETS_SCHEMA, DEFAULTS["support_tickets"]),
    }
    base = target_dir.rstrip("/")

    def write(name, good, bad, flagged):
        replace_table(spark, good, namespace, name, f"{base}/{name}")
        replace_table(spark, bad, namespace, f"{name}_quarantine", f"{base}/{name}_quarantine")
        flagged.unpersist()

    subs, key_rules = _with_key_flags(raw["subscribers"], "customer_id")
    good, bad, flagged = _split(flag_rules(subs, key_rules + subscriber_rules()))
    write("subscribers", good.drop("_customer_id_repeated"), bad.drop("_customer_id_repeated"), flagged)
    written = spark.table(f"{namespace}.subscribers").select(F.col("customer_id").alias("_parent"))

    def referenced(df, key, rules):
        known = written.withColumn("_known", F.lit(True))
        keyed, key_rules = _with_key_flags(df, key)
        joined = keyed.join(known, keyed["customer_id"] == known["_parent"], "left").drop("_parent")
        ref_rule = ("customer_reference", F.col("_known").isNull())
        return flag_rules(joined, key_rules + rules + [ref_rule]).drop("_known", f"_{key}_repeated")

    write("usage_events", *_split(referenced(raw["usage_events"], "event_id", usage_rules())))
    write("support_tickets", *_split(referenced(raw["support_tickets"], "ticket_id", ticket_rules())))

    counts = None
    for name in ("subscribers", "usage_events", "support_tickets"):
        tagged = (raw[name].select(F.lit("rows_read").alias("kind"))
                  .unionByName(spark.table(f"{namespace}.{name}").select(F.lit("rows_written").alias("kind")))
                  .unionByName(spark.table(f"{namespace}.{name}_quarantine")
                               .select(F.lit("rows_quarantined").alias("kind"))))
        row = (tagged.groupBy(F.lit(name).alias("table_name"))
               .pivot("kind", ["rows_read", "rows_written", "rows_quarantined"]).count()
               .select("table_name", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                                       for k in ("rows_read", "rows_written", "rows_quarantined")]))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def load_extracts(spark: SparkSession, extracts: list[DataFrame], name: str, target_dir: str | None = None) -> DataFrame:
    """Write extracts of one churn table, older ones with fewer columns too, as one table and read it back.

    A rerun into the same folder replaces the table.
    """
    path = f"{target_dir or work_dir(spark, 'extracts')}/{name}"
    merged_extracts(extracts, name).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_churn_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the churn tables into a fresh folder under the shared checkpoint folder."""
    return load_churn_tables_into(spark, data_dir, work_dir(spark, "churn-tables"))


# --------------------------------------------------------------------------- usage upsert

USAGE_VALUES = ["event_id", "calls_made", "data_gb_used", "support_tickets", "payment_late",
                "plan_change", "loaded_at"]


def usage_month_rows(usage: DataFrame) -> DataFrame:
    """One current row per (customer_id, usage_month): the latest load wins, then the larger event_id."""
    keyed = usage.withColumn("usage_month", month_start("event_month"))
    return latest_per_key(keyed, ["customer_id", "usage_month"], ["loaded_at", "event_id"], USAGE_VALUES)


def merge_usage_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge one batch of usage reports into the stored table keyed by customer and month."""
    keyed = batch.withColumn("usage_month", month_start("event_month"))
    return merge_latest(spark, keyed, table_path, ["customer_id", "usage_month"],
                        ["loaded_at", "event_id"], USAGE_VALUES, partition_by="usage_month")


def usage_month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all usage reports into a stored table with one current row per subscriber-month."""
    table = f"{work_dir(spark, 'usage-months')}/usage_months"
    return merge_usage_batch(spark, read_table(spark, data_dir, "usage_events"), table)


def describe_categorical_columns(spark: SparkSession, data_dir: str, table: str = "subscribers") -> DataFrame:
    """Values, distinct values and the most frequent value of every text and boolean column of a table."""
    return describe_categories(read_table(spark, data_dir, table))
