"""The command line runs a named job and writes its result."""

from __future__ import annotations

import pytest

from tidemark.__main__ import main, resolve
from tidemark.plans import churn


def test_resolve_finds_jobs():
    assert resolve("churn.at_risk_customers") is churn.at_risk_customers
    with pytest.raises(SystemExit):
        resolve("churn.no_such_job")


def test_main_writes_parquet(spark, sf0001, scratch):
    main(["churn.churn_by_contract", sf0001, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == churn.churn_by_contract(spark, sf0001).count()


def test_main_takes_a_scoring_date(spark, sf0001, scratch):
    main(["churn_models.risk_score_backtest", sf0001, f"{scratch}/out", "--as-of", "2020-07-01"])
    assert spark.read.parquet(f"{scratch}/out").agg({"quarter_start": "max"}).first()[0].isoformat() == "2020-04-01"
