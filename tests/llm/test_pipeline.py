"""The corpus pipeline with columns whose names its operators use themselves, and without rows."""

from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["row_key", "row", "place", "whole", "score", "evidence", "id", "size", "kept", "spans", "is_cut", "key text"]


def test_stages_keep_columns_with_clashing_names(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for start in (docs, docs.limit(0)):
        kept = start.withColumns({name: F.col("doc_id") + i for i, name in enumerate(NAMES)})
        plain = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept, plain = (stage(spark, x, sf0001).checkpoint() for x in (kept, plain))
            assert kept.columns == docs.columns + NAMES and kept.schema["n_chars"] == docs.schema["n_chars"], name
            assert sorted(kept.select(docs.columns).collect(), key=str) == sorted(plain.collect(), key=str), name
            assert kept.filter(" OR ".join(f"`{n}` != doc_id + {i}" for i, n in enumerate(NAMES))).isEmpty()
        name, stage = corpus_pipeline.STAGES[-1]
        assert stage(spark, kept, sf0001).count() == plain.count()
