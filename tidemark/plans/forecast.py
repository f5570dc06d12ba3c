"""Daily revenue forecasting: features, per-series model fits, forecasts and backtests.

The model is fitted on y = ln(1 + daily net revenue):

    y = g(t) * (1 + X beta) + noise

with a piecewise-linear trend g (25 changepoints over the first 80% of observed
days, Laplace prior of scale 0.05 on the slope changes) and X holding Fourier
terms (yearly order 10, weekly order 3, 30.5-day order 5) and one indicator per
holiday and day offset inside its window (normal priors of scale 10). y is
scaled by its largest absolute value and time to [0, 1] over the training days.

Spark does the data work: it reduces sales lines to one row per series and day,
builds horizon dates, holiday windows and backtest folds, and joins and
aggregates the results. Each series (or each series and backtest cutoff) is
then fitted in one ``applyInPandas`` group: the group holds one row per
calendar day, so its size is bounded by the calendar, never by the sales
volume, and the series are fitted in parallel. The fit is a maximum a
posteriori estimate by alternating penalized least squares (trend given
seasonality, seasonality given trend), reweighting for the Laplace prior.

Intervals are normal: residual variance plus the variance of future trend
changes, 2 lambda^2 r h^3 / 3 for scaled horizon h, changepoint rate r and
mean absolute slope change lambda, scaled by (1 + X beta)^2.
"""

from __future__ import annotations

import datetime as _dt
import math
import sys
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.sales import daily_revenue_of, kept_sales, normalized_category
from tidemark.session import checkpointed, ship_with_tasks, work_dir
from tidemark.sources.tables import read_csv, read_table, write_csv

ship_with_tasks(sys.modules[__name__])

# Seasonal components: name, period in days, Fourier order.
SEASONALITIES = (("yearly", 365.25, 10), ("weekly", 7.0, 3), ("monthly", 30.5, 5))
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
HOLIDAY_PRIOR = 10.0
INTERVAL_Z = 1.959963984540054  # two-sided 95% normal quantile
HORIZON_DAYS = 90
EPOCH = "1970-01-01"


# --------------------------------------------------------------------------- features

def horizon_dates_of(daily: DataFrame, keys=(), horizon: int = HORIZON_DAYS) -> DataFrame:
    """Observed days of each series plus the ``horizon`` calendar days after its last one."""
    keys = list(keys)
    observed = daily.select(*keys, "ds", F.lit(False).alias("is_future"))
    if horizon <= 0:
        return observed
    last = daily.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                         .alias("ds"), F.lit(True).alias("is_future"))
    return observed.unionByName(future)


def fourier_terms_of(dates: DataFrame, seasonalities=SEASONALITIES) -> DataFrame:
    """sin and cos of 2 pi k t / period for every day, seasonality and k (t in days since 1970-01-01)."""
    t = F.datediff("ds", F.lit(EPOCH).cast("date")).cast("double")
    terms = [F.struct(F.lit(name).alias("seasonality"), F.lit(k).alias("k"),
                      F.sin(F.lit(2 * math.pi * k / period) * t).alias("sin_value"),
                      F.cos(F.lit(2 * math.pi * k / period) * t).alias("cos_value"))
             for name, period, order in seasonalities for k in range(1, order + 1)]
    return dates.select("ds", F.explode(F.array(*terms)).alias("f")).select(
        "ds", "f.seasonality", "f.k", "f.sin_value", "f.cos_value")


def holiday_windows(holidays: DataFrame) -> DataFrame:
    """(day, holiday, day_offset) for every offset from lower_window to upper_window of each holiday row."""
    return (holidays.select("holiday", "ds", F.explode(F.sequence("lower_window", "upper_window"))
                            .alias("day_offset"))
            .select(F.date_add("ds", F.col("day_offset")).alias("day"), "holiday", "day_offset").distinct())


def holiday_indicators_of(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Active (holiday, day_offset) pairs for each of the given days; days with none have no row."""
    windows = holiday_windows(holidays)
    days = dates.select("ds").distinct()
    return days.join(windows, days["ds"] == windows["day"], "inner").select("ds", "holiday", "day_offset")


def _half_even_position(j, h, c):
    """round(j (h - 1) / c) with halves to even, in integer arithmetic."""
    num = j * (h - 1)
    q = F.floor(num / c).cast("long")
    r = num - q * c
    up = (2 * r > c) | ((2 * r == c) & (q % 2 == 1))
    return (q + up.cast("long")).cast("long")


def trend_basis_of(daily: DataFrame, keys=(), n_changepoints: int = N_CHANGEPOINTS,
                   changepoint_range: float = CHANGEPOINT_RANGE) -> DataFrame:
    """Scaled time and hinge terms max(t - s_j, 0) for every observed day and changepoint.

    Windows are partitioned by series (one row per observed day). Each series'
    changepoints, at most ``n_changepoints``, are packed into one array and
    exploded beside every day, so no join pairs days with changepoints.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    days = daily.select(*keys, "ds",
                        (F.row_number().over(order) - 1).alias("_pos"),
                        F.count(F.lit(1)).over(whole).alias("_n"),
                        F.min("ds").over(whole).alias("_first"), F.max("ds").over(whole).alias("_last"))
    span = F.datediff("_last", "_first")
    days = days.withColumn("t", F.when(span > 0, F.datediff("ds", "_first") / span).otherwise(F.lit(0.0)))
    h = F.floor(F.col("_n") * changepoint_range).cast("long")
    c = F.least(F.lit(n_changepoints).cast("long"), h - 1)
    cps = (days.filter(F.col("_pos") == 0).select(*keys, h.alias("_h"), c.alias("_c"))
           .filter(F.col("_c") >= 1)
           .select(*keys, "_h", "_c", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_c"))).alias("changepoint"))
           .select(*keys, "changepoint", _half_even_position(F.col("changepoint"), F.col("_h"), F.col("_c"))
                   .alias("_pos")))
    cp_days = cps.join(days.select(*keys, "_pos", F.col("ds").alias("changepoint_ds"), F.col("t").alias("s")),
                       keys + ["_pos"], "inner")
    packed = cp_days.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("changepoint", "changepoint_ds", "s"))).alias("_cps"))
    if keys:
        joined = days.join(packed, keys, "inner")
    else:
        joined = days.withColumn("_cps", packed.select("_cps").scalar()).filter(F.col("_cps").isNotNull())
    return joined.select(*keys, "ds", "t", F.explode("_cps").alias("c")).select(
        *keys, "ds", F.col("c.changepoint").cast("int").alias("changepoint"), F.col("c.changepoint_ds"), "t",
        F.greatest(F.col("t") - F.col("c.s"), F.lit(0.0)).alias("basis"))


# --------------------------------------------------------------------------- model

def _changepoint_positions(n: int, n_changepoints: int = N_CHANGEPOINTS,
                           changepoint_range: float = CHANGEPOINT_RANGE) -> list[int]:
    h = int(math.floor(n * changepoint_range))
    c = min(n_changepoints, h - 1)
    if c < 1:
        return []
    out = []
    for j in range(1, c + 1):
        q, r = divmod(j * (h - 1), c)
        out.append(q + (1 if (2 * r > c or (2 * r == c and q % 2 == 1)) else 0))
    return out


def _design(days: np.ndarray, holiday_lists, names: list[str]) -> np.ndarray:
    cols = []
    for _, period, order in SEASONALITIES:
        for k in range(1, order + 1):
            angle = 2 * math.pi * k * days / period
            cols += [np.sin(angle), np.cos(angle)]
    index = {name: i for i, name in enumerate(names)}
    hol = np.zeros((len(days), len(names)))
    for row, active in enumerate(holiday_lists):
        if active is None:
            continue
        for name in active:
            if name in index:
                hol[row, index[name]] = 1.0
    return np.column_stack(cols + [hol]) if names else np.column_stack(cols)


class SeriesModel:
    """A fitted model for one series: scaling, trend and seasonal coefficients, noise level."""

    def __init__(self, day0, day1, y_scale, k, m, s, delta, beta, sigma, names):
        self.day0, self.day1, self.y_scale = day0, day1, y_scale
        self.k, self.m, self.s, self.delta, self.beta = k, m, s, delta, beta
        self.sigma, self.names = sigma, names

    def scaled_time(self, days):
        span = self.day1 - self.day0
        return (days - self.day0) / span if span > 0 else np.zeros(len(days))

    def trend(self, days):
        """The piecewise-linear trend, as a share of the series' scale."""
        t = self.scaled_time(days)
        hinge = np.maximum(t[:, None] - self.s[None, :], 0.0) if len(self.s) else np.zeros((len(t), 0))
        return self.k * t + self.m + hinge @ self.delta

    def components(self, days, holiday_lists):
        """The trend on the log scale, and each seasonal effect and all holiday effects as fractions of it."""
        effects = _design(days, holiday_lists, self.names) * self.beta
        parts, start = {"trend": self.trend(days) * self.y_scale}, 0
        for name, _, order in SEASONALITIES:
            parts[name] = effects[:, start:start + 2 * order].sum(axis=1)
            start += 2 * order
        return parts | {"holidays": effects[:, start:].sum(axis=1)}

    def predict(self, days, holiday_lists):
        """(yhat, lower, upper) on the log scale for the given days (days since 1970-01-01)."""
        t, g = self.scaled_time(days), self.trend(days)
        w = 1.0 + _design(days, holiday_lists, self.names) @ self.beta
        yhat = g * w
        rate = float(len(self.s))
        lam = float(np.mean(np.abs(self.delta))) if len(self.delta) else 0.0
        ahead = np.maximum(t - 1.0, 0.0)
        trend_var = 2.0 * lam ** 2 * rate * ahead ** 3 / 3.0
        sd = np.sqrt(self.sigma ** 2 + trend_var * w ** 2)
        return (yhat * self.y_scale, (yhat - INTERVAL_Z * sd) * self.y_scale,
                (yhat + INTERVAL_Z * sd) * self.y_scale)


def fit_series(days: np.ndarray, y: np.ndarray, holiday_lists, iterations: int = 60) -> SeriesModel:
    """MAP fit of the multiplicative model to one series (days sorted, y on the log scale)."""
    names = sorted({h for active in holiday_lists if active is not None for h in active})
    y_scale = float(np.max(np.abs(y))) or 1.0
    yn = y / y_scale
    day0, day1 = float(days[0]), float(days[-1])
    span = day1 - day0
    t = (days - day0) / span if span > 0 else np.zeros(len(days))
    positions = _changepoint_positions(len(days))
    s = t[positions] if positions else np.zeros(0)
    hinge = np.maximum(t[:, None] - s[None, :], 0.0) if len(s) else np.zeros((len(t), 0))
    X = _design(days, holiday_lists, names)
    n_seasonal = sum(2 * o for _, _, o in SEASONALITIES)
    prior_var = np.array([SEASONALITY_PRIOR ** 2] * n_seasonal + [HOLIDAY_PRIOR ** 2] * len(names))

    base = np.column_stack([t, np.ones(len(t))])
    k, m = np.linalg.lstsq(base, yn, rcond=None)[0] if len(t) > 1 else (0.0, float(yn[0]))
    delta = np.zeros(len(s))
    beta = np.zeros(X.shape[1])
    sigma2 = max(float(np.var(yn - (k * t + m))), 1e-8)
    l1 = 1.0 / CHANGEPOINT_PRIOR
    for _ in range(iterations):
        g = k * t + m + hinge @ delta
        Z = g[:, None] * X
        beta = np.linalg.solve(Z.T @ Z / sigma2 + np.diag(1.0 / prior_var), Z.T @ (yn - g) / sigma2)
        w = 1.0 + X @ beta
        B = w[:, None] * np.column_stack([t, np.ones(len(t)), hinge])
        penalty = np.concatenate([[1.0 / 25.0, 1.0 / 25.0], l1 / np.maximum(np.abs(delta), 1e-6)])
        theta = np.linalg.solve(B.T @ B / sigma2 + np.diag(penalty), B.T @ yn / sigma2)
        k, m, new_delta = float(theta[0]), float(theta[1]), theta[2:]
        resid = yn - (k * t + m + hinge @ new_delta) * w
        new_sigma2 = max(float(np.mean(resid ** 2)), 1e-10)
        done = np.max(np.abs(new_delta - delta)) < 1e-7 if len(delta) else True
        delta, sigma2 = new_delta, new_sigma2
        if done and _ > 5:
            break
    return SeriesModel(day0, day1, y_scale, k, m, s, delta, beta, math.sqrt(sigma2), names)


def _days(series: pd.Series) -> np.ndarray:
    return (pd.to_datetime(series) - pd.Timestamp(EPOCH)).dt.days.to_numpy(dtype=float)


# --------------------------------------------------------------------------- grouped jobs

# Largest holiday calendar (days x features) passed to the fitting tasks.
MAX_CALENDAR_ENTRIES = 1_000_000


def holiday_calendar(holidays: DataFrame) -> dict:
    """{day: sorted 'holiday|offset' features active that day}, for the fitting tasks.

    The calendar is a small dimension table (one row per holiday and year, each
    with a window of a few days); its expanded size is checked before it is
    collected, and larger calendars are refused rather than sent to every task.
    """
    windows = holiday_windows(holidays)
    entries = windows.count()
    if entries > MAX_CALENDAR_ENTRIES:
        raise ValueError(f"holiday calendar has {entries} day entries; at most {MAX_CALENDAR_ENTRIES} are supported")
    calendar = {}
    for row in windows.collect():
        calendar.setdefault(row["day"], []).append(f"{row['holiday']}|{row['day_offset']}")
    return {day: sorted(features) for day, features in calendar.items()}


def _active(days, calendar) -> list:
    return [calendar.get(d) for d in pd.to_datetime(pd.Series(days)).dt.date]


COMPONENTS = ("trend", *(name for name, _, _ in SEASONALITIES), "holidays")
FORECAST_FIELDS = [T.StructField("ds", T.DateType()), T.StructField("revenue", T.DecimalType(28, 2)),
                   T.StructField("yhat_log", T.DoubleType()), T.StructField("lower_log", T.DoubleType()),
                   T.StructField("upper_log", T.DoubleType()), T.StructField("is_future", T.BooleanType()),
                   T.StructField("status", T.StringType()), *(T.StructField(c, T.DoubleType()) for c in COMPONENTS)]


def _forecast_group(keys, min_days, horizon, calendar):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        observed = pdf.sort_values("ds")
        key_values = {k: observed[k].iloc[0] for k in keys}
        if len(observed) < min_days:
            return pd.DataFrame([{**key_values, "ds": None, "revenue": None, "yhat_log": None, "lower_log": None,
                                  "upper_log": None, "is_future": None, "status": "too_short",
                                  **dict.fromkeys(COMPONENTS)}])
        model = fit_series(_days(observed["ds"]), observed["y"].to_numpy(dtype=float),
                           _active(observed["ds"], calendar))
        last = pd.Timestamp(observed["ds"].iloc[-1])
        future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D").date
        days = list(observed["ds"]) + list(future)
        numbers, active = _days(pd.Series(days)), _active(days, calendar)
        yhat, lower, upper = model.predict(numbers, active)
        out = pd.DataFrame({"ds": days, **model.components(numbers, active),
                            "revenue": list(observed["revenue"]) + [None] * len(future),
                            "yhat_log": yhat, "lower_log": lower, "upper_log": upper,
                            "is_future": [False] * len(observed) + [True] * len(future), "status": "ok"})
        for k, v in key_values.items():
            out[k] = v
        return out
    return run


def forecast_series(daily: DataFrame, holidays: DataFrame, keys=(), horizon: int = HORIZON_DAYS,
                    min_days: int = 2) -> DataFrame:
    """Fitted values and forecasts (log scale) for every series, one fit per series in parallel.

    Each group holds a series' observed days; the group builds its own future
    days and reads holiday features from the size-checked calendar, so the only
    shuffle is the one that gathers each series.
    """
    keys = list(keys)
    grouping = keys or ["_series"]
    rows = daily if keys else daily.withColumn("_series", F.lit(0))
    schema = T.StructType([rows.schema[k] for k in grouping] + FORECAST_FIELDS)
    run = _forecast_group(grouping, min_days, horizon, holiday_calendar(holidays))
    out = rows.select(*grouping, "ds", "y", "revenue").groupBy(*grouping).applyInPandas(run, schema)
    return out.drop("_series") if not keys else out


def _to_revenue(log_col):
    return F.expm1(F.col(log_col))


def revenue_forecast_of(tx: DataFrame, holidays: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Observed revenue, fitted values and 90-day forecasts with 95% intervals, in revenue units."""
    fc = forecast_series(daily_revenue_of(tx), holidays, (), horizon)
    return (fc.select("ds", "revenue", _to_revenue("yhat_log").alias("yhat"),
                      _to_revenue("lower_log").alias("yhat_lower"), _to_revenue("upper_log").alias("yhat_upper"),
                      "is_future")
            .orderBy("ds"))


def forecast_components_of(tx: DataFrame, holidays: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The revenue forecast taken apart: ln(1 + yhat) is the trend times 1 plus all effects of the day."""
    fc = forecast_series(daily_revenue_of(tx), holidays, (), horizon)
    return fc.select("ds", *COMPONENTS, _to_revenue("yhat_log").alias("yhat"), _to_revenue("lower_log").alias("yhat_lower"),
                     _to_revenue("upper_log").alias("yhat_upper"), "is_future").orderBy("ds")


def series_daily(tx: DataFrame) -> DataFrame:
    """Daily revenue per (region, category) series: region trimmed and present, category normalized."""
    rows = (tx.filter(F.col("region").isNotNull())
            .withColumn("region", F.trim("region"))
            .withColumn("category", normalized_category()))
    return daily_revenue_of(rows, ["region", "category"])


def region_category_forecasts_of(tx: DataFrame, holidays: DataFrame, horizon: int = HORIZON_DAYS,
                                 min_days: int = 60) -> DataFrame:
    """Forecasts for every region and category series; series under ``min_days`` days are flagged."""
    keys = ["region", "category"]
    fc = forecast_series(series_daily(tx), holidays, keys, horizon, min_days)
    return fc.select(*keys, "ds", "revenue", _to_revenue("yhat_log").alias("yhat"),
                     _to_revenue("lower_log").alias("yhat_lower"), _to_revenue("upper_log").alias("yhat_upper"),
                     "is_future", "status")


MODEL_FIELDS = [T.StructField("status", T.StringType()), T.StructField("days", T.LongType()),
                T.StructField("first_ds", T.DateType()), T.StructField("last_ds", T.DateType()),
                T.StructField("y_scale", T.DoubleType()), T.StructField("sigma", T.DoubleType()),
                T.StructField("k", T.DoubleType()), T.StructField("m", T.DoubleType()),
                T.StructField("changepoints", T.ArrayType(T.DoubleType())),
                T.StructField("deltas", T.ArrayType(T.DoubleType())),
                T.StructField("features", T.ArrayType(T.StringType())),
                T.StructField("betas", T.ArrayType(T.DoubleType()))]


def _model_group(keys, min_days, calendar):
    seasonal = [f"{name}_{fn}{k}" for name, _, order in SEASONALITIES for k in range(1, order + 1)
                for fn in ("sin", "cos")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        key_values = {k: pdf[k].iloc[0] for k in keys}
        if len(pdf) < min_days:
            return pd.DataFrame([{**key_values, "status": "too_short", "days": len(pdf)}])
        model = fit_series(_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float), _active(pdf["ds"], calendar))
        return pd.DataFrame([{**key_values, "status": "ok", "days": len(pdf),
                              "first_ds": pdf["ds"].iloc[0], "last_ds": pdf["ds"].iloc[-1],
                              "y_scale": model.y_scale, "sigma": model.sigma, "k": model.k, "m": model.m,
                              "changepoints": list(map(float, model.s)), "deltas": list(map(float, model.delta)),
                              "features": seasonal + model.names, "betas": list(map(float, model.beta))}])
    return run


def fit_models(daily: DataFrame, holidays: DataFrame, keys, min_days: int = 60) -> DataFrame:
    """One row of fitted coefficients per series (status 'too_short' below ``min_days`` days)."""
    schema = T.StructType([daily.schema[k] for k in keys] + MODEL_FIELDS)
    return (daily.select(*keys, "ds", "y")
            .groupBy(*keys).applyInPandas(_model_group(keys, min_days, holiday_calendar(holidays)), schema))


# --------------------------------------------------------------------------- backtests

def cutoffs_of_days(days: list[int], initial: int, period: int, horizon: int) -> list[int]:
    """Last training days of the folds of one series, latest first, from its sorted observed days as numbers.

    The latest fold tests the last ``horizon`` days; each earlier one starts ``period`` days
    before it, as long as ``initial`` days of history are left. A fold without an observed
    day to test moves back, so that its last test day is the latest observed one before.
    """
    cutoffs, cutoff = [], days[-1] - horizon
    while cutoff >= days[0] + initial:
        cutoffs.append(cutoff)
        cutoff -= period
        trained = bisect_right(days, cutoff)
        if 0 < trained < len(days) and days[trained] > cutoff + horizon:
            cutoff = days[trained - 1] - horizon
    return cutoffs


def _cutoffs_group(initial: int, period: int, horizon: int):
    epoch = _dt.date(1970, 1, 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days = sorted((day - epoch).days for day in pd.to_datetime(pdf["ds"]).dt.date)
        found = cutoffs_of_days(days, initial, period, horizon)
        keys = {k: [pdf[k].iloc[0]] * len(found) for k in pdf.columns if k != "ds"}
        return pd.DataFrame({**keys, "cutoff": pd.Series([epoch + _dt.timedelta(days=c) for c in found], dtype=object)})
    return run


def backtest_cutoffs(daily: DataFrame, keys=(), initial: int = 730, period: int = 30,
                     horizon: int = 30) -> DataFrame:
    """Cutoffs stepping back from the last day - horizon while ``initial`` days of history remain."""
    keys = list(keys) or ["_series"]
    rows = daily.select(*[c for c in keys if c != "_series"], "ds")
    if keys == ["_series"]:
        rows = rows.withColumn("_series", F.lit(0))
    schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField("cutoff", T.DateType())])
    return rows.groupBy(*keys).applyInPandas(_cutoffs_group(initial, period, horizon), schema)


def backtest_folds_of(daily: DataFrame, initial: int = 730, period: int = 30, horizon: int = 30) -> DataFrame:
    """(cutoff, test day, horizon in days, training days) for every fold of a single series."""
    cutoffs = backtest_cutoffs(daily, (), initial, period, horizon).select("cutoff")
    per_cutoff = _fold_rows(daily, cutoffs, horizon)
    train = per_cutoff.filter(~F.col("is_test")).groupBy("cutoff").agg(F.count(F.lit(1)).alias("train_days"))
    return (per_cutoff.filter(F.col("is_test")).join(train, "cutoff", "left")
            .select("cutoff", "ds", F.datediff("ds", "cutoff").cast("int").alias("horizon"),
                    F.coalesce("train_days", F.lit(0)).cast("bigint").alias("train_days")))


def _fold_rows(daily: DataFrame, cutoffs: DataFrame, horizon: int, keys=()) -> DataFrame:
    """Each daily row tagged with every cutoff it trains (ds <= cutoff) or tests (within horizon) for.

    The cutoffs of a series are few (one per period of history), so they travel as
    one array per series (joined on the series keys, or a scalar subquery for a
    single series) and each day picks its folds with a filter on that array.
    """
    keys = list(keys)
    listing = cutoffs.groupBy(*keys).agg(F.collect_list("cutoff").alias("_cutoffs"))
    if keys:
        rows = daily.join(listing, keys, "inner")
    else:
        rows = daily.withColumn("_cutoffs", listing.select("_cutoffs").scalar())
    mine = F.filter("_cutoffs", lambda c: F.col("ds") <= F.date_add(c, horizon))
    return (rows.select("*", F.explode(mine).alias("cutoff")).drop("_cutoffs")
            .withColumn("is_test", F.col("ds") > F.col("cutoff")))


def _backtest_group_for(keys, calendar):
    columns = list(keys) + ["cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        train = pdf[~pdf["is_test"]]
        test = pdf[pdf["is_test"]]
        if len(train) < 2 or test.empty:
            return pd.DataFrame(columns=columns)
        model = fit_series(_days(train["ds"]), train["y"].to_numpy(dtype=float), _active(train["ds"], calendar))
        yhat, lower, upper = model.predict(_days(test["ds"]), _active(test["ds"], calendar))
        out = pd.DataFrame({"cutoff": test["cutoff"].to_numpy(), "ds": test["ds"].to_numpy(),
                            "y": test["y"].to_numpy(dtype=float), "yhat": yhat, "yhat_lower": lower,
                            "yhat_upper": upper})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[columns]
    return run


def backtest_series(daily: DataFrame, holidays: DataFrame, keys=(), initial: int = 730, period: int = 30,
                    horizon: int = 30) -> DataFrame:
    """Refit per series and cutoff on the days up to the cutoff; predict the next ``horizon`` days.

    Every (series, cutoff) fold is its own group, so all folds of all series are
    fitted in parallel, and a fold sees only its series' rows at or before its
    cutoff when fitting. Series too short for a cutoff have no rows.
    """
    keys = list(keys)
    # The daily series (one row per series and day) feeds the cutoffs and the folds;
    # it is materialized once so the sales feed is reduced only once.
    daily = daily.select(*keys, "ds", "y").transform(checkpointed)
    cutoffs = backtest_cutoffs(daily, keys, initial, period, horizon).select(*keys, "cutoff")
    rows = _fold_rows(daily, cutoffs, horizon, keys)
    fields = [daily.schema[k] for k in keys] + [
        T.StructField(name, kind) for name, kind in
        (("cutoff", T.DateType()), ("ds", T.DateType()), ("y", T.DoubleType()), ("yhat", T.DoubleType()),
         ("yhat_lower", T.DoubleType()), ("yhat_upper", T.DoubleType()))]
    run = _backtest_group_for(keys, holiday_calendar(holidays))
    return rows.groupBy(*keys, "cutoff").applyInPandas(run, T.StructType(fields))


def backtest_of(tx: DataFrame, holidays: DataFrame, initial: int = 730, period: int = 30,
                horizon: int = 30) -> DataFrame:
    """Backtest of the total daily revenue series, with back-transformed actuals and predictions."""
    cv = backtest_series(daily_revenue_of(tx), holidays, (), initial, period, horizon)
    return cv.select("cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper",
                     F.expm1("y").alias("y_exp"), F.expm1("yhat").alias("yhat_exp"))


def seasonal_naive_backtest(daily: DataFrame, initial: int = 730, period: int = 30,
                            horizon: int = 30) -> DataFrame:
    """Backtest rows of the same-weekday naive forecast: the latest training day on d's weekday."""
    cutoffs = backtest_cutoffs(daily, (), initial, period, horizon).select("cutoff")
    rows = _fold_rows(daily.select("ds", "y"), cutoffs, horizon).withColumn("_dow", F.dayofweek("ds"))
    naive = (rows.filter(~F.col("is_test")).groupBy("cutoff", "_dow")
             .agg(F.max_by("y", "ds").alias("_naive")))
    return (rows.filter(F.col("is_test")).join(naive, ["cutoff", "_dow"], "left")
            .select("cutoff", "ds", F.datediff("ds", "cutoff").cast("int").alias("horizon"), "y",
                    F.col("_naive").alias("yhat"), (F.col("_naive") * 0.9).alias("yhat_lower"),
                    (F.col("_naive") * 1.1).alias("yhat_upper")))


def _rolling_metrics(pdf: pd.DataFrame, window: int | None = None, share: float = 0.1) -> pd.DataFrame:
    """Per-horizon means over ``window`` rows: the horizon's rows, then whole earlier horizons,
    the last one weighted in part. Horizons without ``window`` rows at or below them are dropped."""
    pdf = pdf.sort_values("horizon").reset_index(drop=True)
    if window is None:
        window = max(1, int(math.floor(share * float(pdf["n"].sum()))))
    out = []
    for i in range(len(pdf)):
        taken, sums = 0, np.zeros(4)
        for j in range(i, -1, -1):
            n = pdf.at[j, "n"]
            group = pdf.loc[j, ["se", "ae", "ape", "cov"]].to_numpy(dtype=float)
            need = window - taken
            if n >= need:
                sums += group / n * need
                taken = window
                break
            sums += group
            taken += n
        if taken < window:
            continue
        mse, mae, mape, cov = sums / window
        out.append({"horizon": int(pdf.at[i, "horizon"]), "mse": mse, "rmse": math.sqrt(mse), "mae": mae,
                    "mape": mape, "coverage": cov})
    return pd.DataFrame(out, columns=["horizon", "mse", "rmse", "mae", "mape", "coverage"])


def horizon_metrics(cv: DataFrame, rolling_window: float = 0.1, keys=()) -> DataFrame:
    """Per-horizon error metrics smoothed over a trailing share of each series' rows (log scale).

    Rows are first summed per series and horizon (one aggregate); the smoothing
    then runs per series on that table, whose size is the number of horizons.
    """
    keys = list(keys)
    grouping = keys or ["_series"]
    cv = cv.withColumn("horizon", F.datediff("ds", "cutoff"))
    if not keys:
        cv = cv.withColumn("_series", F.lit(0))
    per = cv.groupBy(*grouping, "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("y") - F.col("yhat")) ** 2).alias("se"),
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("ae"),
        F.sum(F.try_divide(F.abs(F.col("y") - F.col("yhat")), F.abs(F.col("y")))).alias("ape"),
        F.sum(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double"))
        .alias("cov"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _rolling_metrics(pdf, share=rolling_window)
        for k in grouping:
            out[k] = pdf[k].iloc[0]
        return out[grouping + ["horizon", "mse", "rmse", "mae", "mape", "coverage"]]

    fields = [per.schema[k] for k in grouping] + [
        T.StructField("horizon", T.IntegerType())] + [
        T.StructField(c, T.DoubleType()) for c in ("mse", "rmse", "mae", "mape", "coverage")]
    out = per.groupBy(*grouping).applyInPandas(run, T.StructType(fields))
    if not keys:
        out = out.drop("_series")
    return out.orderBy(*keys, "horizon")


def rolling_weights(rows: DataFrame, share: float = 0.1, keys=()) -> DataFrame:
    """How much each horizon's rows count towards the figures of each horizon.

    A figure covers ``window`` rows, a ``share`` of the series: those of its own horizon, then of
    the next smaller ones. Counted up over the horizons, these are the last ``window`` rows up
    to its own, so a group's part is its overlap with them, spread evenly over its rows.
    Returns the keys, ``horizon``, ``source`` (the horizon of the rows), ``weight`` of each row
    and ``window``. Horizons with fewer rows up to them have none.
    """
    series = Window.partitionBy(*keys)
    upto = series.orderBy("horizon")
    counted = rows.groupBy(*keys, "horizon").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "horizon", F.greatest(F.lit(1), F.floor(F.sum("n").over(series) * F.lit(share))).alias("window"),
        F.sum("n").over(upto).alias("last"),
        F.collect_list(F.struct(F.col("horizon").alias("source"), "n")).over(upto).alias("groups"),
        F.collect_list("n").over(upto).alias("sizes"))
    # Rows counted up to the end of each group, from the horizon's own total backwards.
    ends = F.transform("groups", lambda g, i: F.struct(g["source"].alias("source"), g["n"].alias("n"), F.aggregate(
        F.slice("sizes", F.lit(1), i + 1), F.lit(0).cast("long"), lambda total, n: total + n).alias("stop")))
    part = F.col("stop") - F.greatest(F.col("stop") - F.col("n"), F.col("last") - F.col("window"))
    return (counted.filter("last >= window").select(*keys, "horizon", "window", "last", F.inline(ends))
            .select(*keys, "horizon", "source", "window", (part / F.col("n")).alias("weight")).filter("weight > 0"))


def forecast_accuracy_of(predictions: DataFrame, naive: DataFrame, rolling_window: float = 0.1) -> DataFrame:
    """Typical percentage errors in money per days ahead, of the model and of a naive forecast.

    ``predictions`` are those of :func:`backtest_of`, ``naive`` those of
    :func:`seasonal_naive_backtest` for the same folds. Days without revenue have no percentage
    error and are left out. The median error is the smallest one such that rows up to it hold
    half of the weight; the symmetric error is a mean.
    """
    other = naive.select("cutoff", "ds", F.expm1("yhat").alias("naive_exp"))
    rows = predictions.filter("y_exp != 0").join(other, ["cutoff", "ds"], "left").withColumn("horizon", F.datediff("ds", "cutoff"))
    actual = F.abs("y_exp")

    def errors(forecast: str) -> list[F.Column]:
        error = F.abs(F.col(forecast) - F.col("y_exp"))
        return [(error / actual).alias("ape"), (2 * error / (actual + F.abs(forecast))).alias("sape")]

    both = F.array(F.struct(F.lit("model").alias("forecast"), *errors("yhat_exp")), F.struct(F.lit("naive").alias("forecast"), *errors("naive_exp")))
    covered = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double").alias("covered")
    weighed = (rows.select(F.col("horizon").alias("source"), covered, F.inline(both))
               .join(rolling_weights(rows, rolling_window), "source"))
    below = F.sum("weight").over(Window.partitionBy("horizon", "forecast").orderBy("ape"))
    # Weights such as 1/3 do not add up exactly, so half of them is met within rounding.
    half = below >= F.col("window") * (0.5 - 1e-12)

    def figure(name: str, forecast: str) -> F.Column:
        own = F.col("forecast") == forecast
        if name == "mdape":
            return F.min(F.when(own & F.col("half"), F.col("ape"))).alias(f"{forecast}_mdape")
        value = "sape" if name == "smape" else "covered"
        return (F.sum(F.when(own, F.col(value) * F.col("weight"))) / F.first("window")).alias(f"{forecast}_{name}")

    return weighed.withColumn("half", half).groupBy("horizon").agg(
        figure("mdape", "model"), figure("smape", "model"), figure("coverage", "model"),
        figure("mdape", "naive"), figure("smape", "naive")).orderBy("horizon")


def forecast_vs_actual_of(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Actual revenue beside a same-weekday naive forecast (the latest earlier observed day)."""
    dates = horizon_dates_of(daily, (), horizon).join(daily.select("ds", "revenue"), "ds", "left")
    prior = (Window.partitionBy(F.dayofweek("ds")).orderBy("ds")
             .rowsBetween(Window.unboundedPreceding, -1))
    yhat = F.last(F.col("revenue").cast("double"), ignorenulls=True).over(prior)
    return (dates.select("ds", F.col("revenue").alias("actual"), yhat.alias("yhat"), "is_future")
            .select("ds", "actual", "yhat", (F.col("yhat") * 0.9).alias("yhat_lower"),
                    (F.col("yhat") * 1.1).alias("yhat_upper"), "is_future",
                    (F.col("actual").cast("double") - F.col("yhat")).alias("error"))
            .orderBy("ds"))


# --------------------------------------------------------------------------- queries

def _tx(spark, data_dir):
    return read_table(spark, data_dir, "transactions")


def _holidays(spark, data_dir):
    return read_table(spark, data_dir, "holidays")


def forecast_horizon_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed sale days plus the 90 days after the last one."""
    return horizon_dates_of(daily_revenue_of(_tx(spark, data_dir))).orderBy("ds")


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal sine and cosine terms for the forecast's days."""
    return fourier_terms_of(horizon_dates_of(daily_revenue_of(_tx(spark, data_dir))))


def holiday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active holiday effects for the forecast's days."""
    dates = horizon_dates_of(daily_revenue_of(_tx(spark, data_dir)))
    return holiday_indicators_of(dates, _holidays(spark, data_dir))


def trend_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend hinge terms for the observed days."""
    return trend_basis_of(_daily_once(spark, data_dir))


def _daily_once(spark, data_dir):
    """The total daily series, materialized once for jobs that read it several times."""
    return daily_revenue_of(_tx(spark, data_dir)).transform(checkpointed)


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cutoffs, their test days and training-day counts."""
    return backtest_folds_of(_daily_once(spark, data_dir))


def seasonal_naive_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-horizon error metrics of the same-weekday naive forecast in the backtest folds."""
    return horizon_metrics(seasonal_naive_backtest(_daily_once(spark, data_dir)))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual revenue beside the same-weekday naive forecast, flagging days after the last actual."""
    return forecast_vs_actual_of(daily_revenue_of(_tx(spark, data_dir)))


def revenue_forecast(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Daily revenue forecast 90 days past the last sale day, also written as headered CSV."""
    fc = revenue_forecast_of(_tx(spark, data_dir), _holidays(spark, data_dir))
    path = (target_dir or work_dir(spark, "revenue-forecast")).rstrip("/") + "/forecast_csv"
    write_csv(fc.coalesce(1), path)
    return read_csv(spark, path, fc.schema).orderBy("ds")


def forecast_components(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Trend, seasonal and holiday effects behind each day's forecast, also written with bounds as headered CSV."""
    parts = forecast_components_of(_tx(spark, data_dir), _holidays(spark, data_dir))
    path = (target_dir or work_dir(spark, "forecast-components")).rstrip("/") + "/components_csv"
    write_csv(parts.coalesce(1), path)
    return read_csv(spark, path, parts.schema).drop("yhat_lower", "yhat_upper").orderBy("ds")


def forecast_backtest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Expanding-window backtest of the revenue model; per-horizon metrics are written beside it."""
    cv = backtest_of(_tx(spark, data_dir), _holidays(spark, data_dir))
    target = (target_dir or work_dir(spark, "forecast-backtest")).rstrip("/")
    cv.write.mode("overwrite").parquet(f"{target}/predictions")
    stored = spark.read.parquet(f"{target}/predictions")
    horizon_metrics(stored).write.mode("overwrite").parquet(f"{target}/metrics")
    return stored


def forecast_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical percentage error of the revenue model per days ahead, beside that of a same-weekday naive forecast."""
    predictions = backtest_of(_tx(spark, data_dir), _holidays(spark, data_dir)).transform(checkpointed)
    return forecast_accuracy_of(predictions, seasonal_naive_backtest(_daily_once(spark, data_dir)))


def region_category_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day forecasts for every region and category series at once."""
    return region_category_forecasts_of(_tx(spark, data_dir), _holidays(spark, data_dir))


def series_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-horizon backtest errors of the revenue model for every region and category series at once."""
    keys = ["region", "category"]
    cv = backtest_series(series_daily(_tx(spark, data_dir)), _holidays(spark, data_dir), keys)
    return horizon_metrics(cv, keys=keys)


def fit_revenue_models(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Coefficients of the model fitted to every (region, category) series, stored as a table."""
    models = fit_models(series_daily(_tx(spark, data_dir)), _holidays(spark, data_dir), ["region", "category"])
    path = (target_dir or work_dir(spark, "revenue-models")).rstrip("/") + "/models"
    models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
