"""Forecasting: feature jobs against worked cases, model laws and planted series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans import forecast as fc
from tidemark.plans.sales import daily_revenue_of
from tests.oracle import duckdb_rows


def _daily(spark, start, end, skip=()):
    days = pd.date_range(start, end, freq="D")
    rows = [(d.date(), 1.0) for d in days if d.date() not in skip]
    return spark.createDataFrame(rows, "ds date, y double")


def test_cutoffs_match_worked_example(spark):
    cutoffs = [r.cutoff for r in fc.backtest_cutoffs(_daily(spark, "2021-01-01", "2023-12-30")).collect()]
    assert len(cutoffs) == 12 and max(cutoffs) == dt.date(2023, 11, 30) and min(cutoffs) == dt.date(2023, 1, 4)


def test_cutoff_jumps_over_a_gap(spark):
    gap = {d.date() for d in pd.date_range("2023-06-01", "2023-08-31")}
    cutoffs = sorted(r.cutoff for r in fc.backtest_cutoffs(_daily(spark, "2021-01-01", "2023-12-30", gap)).collect())
    assert all(not (dt.date(2023, 5, 31) < c < dt.date(2023, 8, 2)) for c in cutoffs)


def test_horizon_dates_and_fourier(spark):
    daily = _daily(spark, "2023-01-01", "2023-01-10")
    dates = fc.horizon_dates_of(daily, (), 90)
    assert dates.count() == 100 and dates.filter("is_future").agg(F.min("ds")).first()[0] == dt.date(2023, 1, 11)
    terms = fc.fourier_terms_of(dates.filter(F.col("ds") == dt.date(2023, 1, 1)))
    assert terms.count() == 18
    t = (dt.date(2023, 1, 1) - dt.date(1970, 1, 1)).days
    weekly = terms.filter("seasonality = 'weekly' and k = 2").first()
    assert abs(weekly.sin_value - math.sin(2 * math.pi * 2 * t / 7)) < 1e-9


def test_holiday_indicators_cover_windows(spark):
    holidays = spark.createDataFrame([("Feast", dt.date(2023, 1, 5), -2, 1), ("Fair", dt.date(2023, 1, 4), 0, 0)],
                                     "holiday string, ds date, lower_window int, upper_window int")
    got = {(r.ds, r.holiday, r.day_offset) for r in
           fc.holiday_indicators_of(_daily(spark, "2023-01-01", "2023-01-10"), holidays).collect()}
    assert got == {(dt.date(2023, 1, 3), "Feast", -2), (dt.date(2023, 1, 4), "Feast", -1),
                   (dt.date(2023, 1, 5), "Feast", 0), (dt.date(2023, 1, 6), "Feast", 1),
                   (dt.date(2023, 1, 4), "Fair", 0)}


def test_trend_basis_positions(spark):
    daily = _daily(spark, "2023-01-01", "2023-04-10")  # 100 days
    basis = fc.trend_basis_of(daily).toPandas()
    assert basis.changepoint.nunique() == 25 and len(basis) == 100 * 25
    h = 80
    expected = [round(j * (h - 1) / 25) for j in range(1, 26)]
    got = basis.drop_duplicates("changepoint").sort_values("changepoint")
    first = dt.date(2023, 1, 1)
    assert [(d - first).days for d in got.changepoint_ds] == expected
    row = basis[(basis.changepoint == 1) & (basis.ds == dt.date(2023, 4, 10))].iloc[0]
    assert abs(row.basis - (1.0 - expected[0] / 99)) < 1e-12


def test_fit_recovers_planted_series():
    rng = np.random.default_rng(3)
    days = np.arange(19000, 19000 + 800, dtype=float)
    weekly = 0.05 * np.sin(2 * np.pi * days / 7)
    holiday = np.zeros(len(days))
    hol_lists = [None] * len(days)
    for i in range(30, len(days), 90):
        holiday[i] = 0.1
        hol_lists[i] = ["Sale|0"]
    trend = 8 + 0.001 * (days - days[0])
    y = trend * (1 + weekly + holiday) + rng.normal(0, 0.02, len(days))
    model = fc.fit_series(days, y, hol_lists)
    yhat, lower, upper = model.predict(days, hol_lists)
    assert np.sqrt(np.mean((yhat - y) ** 2)) < 0.03
    assert np.mean((y >= lower) & (y <= upper)) > 0.9
    assert model.beta[-1] > 0.05


def test_fold_ignores_rows_after_cutoff():
    days = pd.date_range("2021-01-01", periods=400, freq="D")
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"ds": days.date, "y": 8 + rng.normal(0, 0.1, 400), "cutoff": dt.date(2021, 12, 1)})
    pdf["is_test"] = pdf["ds"] > pdf["cutoff"]
    pdf = pdf[pdf["ds"] <= dt.date(2021, 12, 31)]
    group = fc._backtest_group_for((), {})
    first = group(pdf.copy())
    changed = pdf.copy()
    changed.loc[changed["is_test"], "y"] = 99.0
    second = group(changed)
    assert np.allclose(first.yhat, second.yhat) and np.allclose(first.yhat_upper, second.yhat_upper)


def test_revenue_forecast_laws(spark, sf001):
    out = fc.revenue_forecast(spark, sf001).toPandas()
    observed = out[~out.is_future]
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    assert out.is_future.sum() == 90
    y = np.log1p(observed.revenue.astype(float).to_numpy())
    rmse = np.sqrt(np.mean((np.log1p(observed.yhat.to_numpy()) - y) ** 2))
    by_day = dict(zip(observed.ds, y))
    lagged = [(v, by_day.get(d - dt.timedelta(days=7))) for d, v in by_day.items()]
    lag_rmse = np.sqrt(np.mean([(v - w) ** 2 for v, w in lagged if w is not None]))
    assert rmse <= lag_rmse
    revenue = observed.revenue.astype(float)
    assert np.mean((revenue >= observed.yhat_lower) & (revenue <= observed.yhat_upper)) >= 0.85


def test_backtest_beats_naive(spark, sf001):
    cv = fc.forecast_backtest(spark, sf001).toPandas()
    naive = fc.seasonal_naive_backtest(daily_revenue_of(spark.read.parquet(f"{sf001}/transactions.parquet")))
    naive = naive.toPandas()
    assert len(cv) == len(naive)
    assert np.mean(np.abs(cv.y - cv.yhat)) <= 1.1 * np.mean(np.abs(naive.y - naive.yhat))
    assert (cv.yhat_lower <= cv.yhat).all() and (cv.yhat <= cv.yhat_upper).all()


def test_rolling_metrics_weights_the_last_group_in_part():
    pdf = pd.DataFrame({"horizon": [1, 2, 3], "n": [2, 2, 2], "se": [2.0, 4.0, 6.0], "ae": [2.0, 4.0, 6.0],
                        "ape": [0.0, 0.0, 0.0], "cov": [2.0, 2.0, 2.0]})
    out = fc._rolling_metrics(pdf, window=3)
    assert list(out.horizon) == [2, 3]
    assert abs(out.mse.iloc[0] - (4.0 + 1.0) / 3) < 1e-12 and abs(out.mse.iloc[1] - (6.0 + 2.0) / 3) < 1e-12


def test_region_category_series_flag_short_ones(spark, sf001):
    out = fc.region_category_forecasts(spark, sf001).toPandas()
    assert set(out.status) <= {"ok", "too_short"}
    ok = out[out.status == "ok"]
    assert (ok.yhat_lower <= ok.yhat).all() and (ok.yhat <= ok.yhat_upper).all()
    short = out[out.status == "too_short"]
    assert short.ds.isna().all()


def test_series_backtest_metrics_cover_long_series(spark, sf001):
    out = fc.series_backtest_metrics(spark, sf001).toPandas()
    assert not out.empty and (out.mse >= 0).all() and ((out.coverage >= 0) & (out.coverage <= 1)).all()
    assert (abs(out.rmse - np.sqrt(out.mse)) < 1e-9).all()
    assert out.groupby(["region", "category"]).horizon.is_monotonic_increasing.all()


def test_fitted_models_store_consistent_coefficients(spark, sf001, scratch):
    models = fc.fit_revenue_models(spark, sf001, scratch).toPandas()
    assert set(models.status) <= {"ok", "too_short"}
    ok = models[models.status == "ok"]
    assert not ok.empty
    for _, row in ok.iterrows():
        assert len(row.deltas) == len(row.changepoints) <= fc.N_CHANGEPOINTS
        assert len(row.betas) == len(row.features) >= sum(2 * o for _, _, o in fc.SEASONALITIES)
        assert row.sigma > 0 and row.y_scale > 0 and row.days >= 60


def test_components_make_up_the_forecast(spark, sf001):
    parts = fc.forecast_components(spark, sf001).toPandas()
    whole = fc.revenue_forecast(spark, sf001).toPandas()
    assert list(parts["ds"]) == list(whole["ds"]) and np.allclose(parts["yhat"], whole["yhat"])
    effects = parts[["yearly", "weekly", "monthly", "holidays"]].sum(axis=1)
    assert np.allclose(np.log1p(parts["yhat"]), parts["trend"] * (1 + effects), atol=1e-6)
    future = parts[parts["is_future"]]
    assert abs(future["weekly"][:7].sum()) < 1e-6 and abs(future["monthly"][:61].sum()) < 1e-6
    assert np.allclose(np.diff(future["trend"], 2), 0, atol=1e-6)
    days = {r.day for r in fc.holiday_windows(spark.read.parquet(f"{sf001}/holidays.parquet")).collect()}
    assert (parts.loc[~parts["ds"].isin(days), "holidays"] == 0).all()


def _revenue_by_day(data_dir):
    """Observed days with revenue and its log, from plain SQL."""
    rows = duckdb_rows("""SELECT date, coalesce(sum(revenue), 0)::DOUBLE FROM
        (SELECT DISTINCT transaction_id, date, revenue FROM transactions WHERE is_returned = 0) GROUP BY 1 ORDER BY 1""", data_dir)[1]
    return {day: revenue for day, revenue in rows}


def _folds(days):
    """(cutoff, test day) of all folds, by looking at every day."""
    span, found = dt.timedelta(days=30), []
    cutoff = max(days) - span
    while cutoff >= min(days) + dt.timedelta(days=730):
        found += [(cutoff, day) for day in days if cutoff < day <= cutoff + span]
        cutoff -= span
        if not any(cutoff < day <= cutoff + span for day in days):
            cutoff = max((day for day in days if day <= cutoff), default=dt.date.min + span) - span
    return found


def test_folds_equal_a_plain_version(spark, sf001):
    days = list(_revenue_by_day(sf001))
    gaps = [d for d in days if not dt.date(2023, 3, 1) <= d <= dt.date(2023, 6, 20)]  # a long closure, made up
    for observed in (days, gaps, days[:100]):
        df = spark.createDataFrame([(d, 1.0) for d in observed], "ds date, y double")
        found = sorted(map(tuple, fc.backtest_folds_of(df).collect()))
        assert found == sorted((c, d, (d - c).days, sum(x <= c for x in observed)) for c, d in _folds(observed))
    assert sorted(map(tuple, fc.backtest_folds(spark, sf001).collect()))[0][0] == min(c for c, _ in _folds(days))


def test_forecast_beside_actuals_equals_a_plain_version(spark, sf001):
    daily = _revenue_by_day(sf001)
    last = max(daily)
    days = sorted(daily) + [last + dt.timedelta(days=k) for k in range(1, 91)]
    rows = fc.forecast_vs_actual(spark, sf001).collect()
    assert [r.ds for r in rows] == days
    for r in rows:
        earlier = [d for d in daily if d < r.ds and d.weekday() == r.ds.weekday()]
        wanted = daily[max(earlier)] if earlier else None
        assert r.is_future == (r.ds > last) and (r.actual is None) == r.is_future and r.yhat == wanted
        if wanted is not None:
            assert (r.yhat_lower, r.yhat_upper) == pytest.approx((0.9 * wanted, 1.1 * wanted))
            assert r.is_future or r.error == pytest.approx(daily[r.ds] - wanted)


def test_naive_backtest_metrics_equal_a_plain_version(spark, sf001):
    y = {d: math.log1p(r) for d, r in _revenue_by_day(sf001).items()}
    by_horizon = {}
    for cutoff, day in _folds(list(y)):
        guess = y[max(d for d in y if d <= cutoff and d.weekday() == day.weekday())]
        error = abs(y[day] - guess)
        by_horizon.setdefault((day - cutoff).days, []).append(
            (error ** 2, error, error / abs(y[day]), float(0.9 * guess <= y[day] <= 1.1 * guess)))
    w = max(1, sum(map(len, by_horizon.values())) // 10)
    expected = {}
    for horizon in sorted(by_horizon):
        sums, left = [0.0] * 4, w
        for h in range(horizon, 0, -1):
            rows = by_horizon.get(h, [])
            if rows and left:
                taken = min(left, len(rows))
                sums = [s + taken * sum(r[k] for r in rows) / len(rows) for k, s in enumerate(sums)]
                left -= taken
        if not left:
            expected[horizon] = [s / w for s in sums]
    found = {r.horizon: r for r in fc.seasonal_naive_backtest_metrics(spark, sf001).collect()}
    assert set(found) == set(expected)
    for h, (mse, mae, mape, coverage) in expected.items():
        r = found[h]
        assert (r.mse, r.rmse, r.mae, r.mape, r.coverage) == pytest.approx((mse, mse ** 0.5, mae, mape, coverage))


def test_accuracy_equals_a_plain_version(spark):
    """A made-up backtest whose folds miss some days, with one day without revenue."""
    source, rows = np.random.default_rng(3), []
    for fold in range(7):
        cutoff = dt.date(2024, 1, 1) + dt.timedelta(days=30 * fold)
        for ahead in range(1, 31):
            if source.random() < 0.8:
                y, yhat, naive = (float(x) for x in source.normal(5, 1, 3))
                if (fold, ahead) == (2, 9) or len(rows) == 40:
                    y = 0.0
                rows.append((cutoff, cutoff + dt.timedelta(days=ahead), y, yhat, yhat - 1, yhat + 1, math.expm1(y), math.expm1(yhat), naive))
    table = spark.createDataFrame(rows, "cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double, "
                                        "y_exp double, yhat_exp double, naive double").repartition(5)
    found = fc.forecast_accuracy_of(table.drop("naive"), table.select("cutoff", "ds", F.col("naive").alias("yhat"))).collect()

    kept = [r for r in rows if r[6] != 0]
    assert len(kept) < len(rows)
    window, expected = max(1, len(kept) // 10), []
    for horizon in range(1, 31):
        weighed, left = [], window
        for h in range(horizon, 0, -1):
            group = [r for r in kept if (r[1] - r[0]).days == h]
            if group and left:
                taken = min(left, len(group))
                weighed += [(r, taken / len(group)) for r in group]
                left -= taken
        if left:
            continue
        figures = [horizon]
        for forecast in (lambda r: r[7], lambda r: math.expm1(r[8])):
            errors = sorted((abs(forecast(r) - r[6]) / abs(r[6]), w) for r, w in weighed)
            total, median = 0.0, None
            for error, w in errors:
                total += w
                if median is None and total >= window / 2 - 1e-9:
                    median = error
            figures += [median, sum(2 * w * abs(forecast(r) - r[6]) / (abs(r[6]) + abs(forecast(r))) for r, w in weighed) / window]
        figures.insert(3, sum(w for r, w in weighed if r[4] <= r[2] <= r[5]) / window)
        expected.append(figures)
    assert len(found) == len(expected) > 20
    for row, figures in zip(found, expected):
        assert tuple(row) == pytest.approx(tuple(figures))


def test_accuracy_report_beats_the_naive_forecast(spark, sf001):
    rows = fc.forecast_accuracy_report(spark, sf001).collect()
    assert rows and all(0 <= r.model_coverage <= 1 and r.model_smape <= 2 for r in rows)
    assert sum(r.model_mdape for r in rows) < sum(r.naive_mdape for r in rows)
