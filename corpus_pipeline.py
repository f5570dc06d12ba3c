"""A corpus made ready for training: filtered, deduplicated, decontaminated and encoded.

Each stage takes (spark, docs, data folder) and returns what it keeps as a DataFrame, with
the columns of the documents table; the last one returns the encoded documents. ``run``
writes every stage's result to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, near_duplicates, pieces, repeats, tables, toxicity
from tidemark.session import work_dir


def with_own_keys(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a column ``row`` beside ``text`` and ``row_key``: different in every row, in the order of ``doc_id``.

    Rows without an id come last. Rows that share an id get keys of their own. Columns in
    ``row`` cannot clash with those of an operator, whatever their names.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return packed.select("row", "row.text", F.col("row.doc_id").alias("row_key"))
    placed = tables.saved(packed.withColumn("place", F.monotonically_increasing_id()))
    ordered = placed.select("row.doc_id", "place").orderBy(F.asc_nulls_last("doc_id"), "place")
    keys = tables.saved(ordered.select("place", F.monotonically_increasing_id().alias("row_key")))
    return placed.join(keys, "place").select("row", "row.text", "row_key")


def keep_not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    known = docs.select("doc_id", F.lit(False).alias("held_out"), "text")
    index = toxicity.learned(known, tables.read(spark, sf_dir, "labels"))
    # Texts go through the Python workers once, not a second time within the row.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    kept = toxicity.score(packed, index, with_text=True).filter("score < 0.5")
    return kept.select(*(F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    keyed = with_own_keys(docs)
    rest = near_duplicates.near_duplicate_groups(keyed, "row_key").filter("NOT kept").select("row_key")
    return keyed.join(rest, "row_key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred earlier; one that is left without text goes.

    The other columns travel through the operator with the text, so that no text is joined again.
    """
    others = F.struct(F.col("row").dropFields("text").alias("row"), F.col("text").isNull().alias("no_text")).alias("others")
    keyed = with_own_keys(docs).select("row_key", "text", others)
    cut = repeats.without_repeats(keyed, "row_key", whole_characters=True, carried="others").select(
        "others.*", (F.size("spans") > 0).alias("is_cut"), F.col("kept").cast("string").alias("kept_text"))
    new = {"text": F.when(~F.col("no_text"), F.col("kept_text")),
           "n_chars": F.when(F.col("is_cut"), F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return cut.filter("NOT is_cut OR trim(kept_text) != ''").select(
        *(new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def keep_without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_own_keys(docs)
    found = decontamination.contaminated(keyed, tables.read(spark, sf_dir, "benchmark"), "row_key").select("row_key").distinct()
    return keyed.join(found, "row_key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit integers) and their number."""
    coded = pieces.encode_texts(docs)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", keep_not_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_without_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = tables.read(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
