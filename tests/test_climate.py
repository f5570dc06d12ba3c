"""Climate jobs against reference SQL, plus small worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import climate, climate_sql
from tests.oracle import assert_same_rows

CASES = [
    (climate.clean_climate_observations, climate_sql.CLEAN_CLIMATE_OBSERVATIONS_SQL),
    (climate.impute_temperatures, climate_sql.IMPUTE_TEMPERATURES_SQL),
    (climate.impute_sunshine, climate_sql.IMPUTE_SUNSHINE_SQL),
    (climate.monthly_climate_means, climate_sql.MONTHLY_CLIMATE_MEANS_SQL),
    (climate.annual_climate_totals, climate_sql.ANNUAL_CLIMATE_TOTALS_SQL),
    (climate.season_means, climate_sql.SEASON_MEANS_SQL),
    (climate.annual_frost_days, climate_sql.ANNUAL_FROST_DAYS_SQL),
    (climate.rain_heat_scale, climate_sql.RAIN_HEAT_SCALE_SQL),
    (climate.extreme_observations, climate_sql.EXTREME_OBSERVATIONS_SQL),
    (climate.extreme_months, climate_sql.EXTREME_MONTHS_SQL),
    (climate.extreme_years, climate_sql.EXTREME_YEARS_SQL),
    (climate.station_decade_trends, climate_sql.STATION_DECADE_TRENDS_SQL),
    (climate.climate_correlations, climate_sql.CLIMATE_CORRELATIONS_SQL),
    (climate.observation_histograms, climate_sql.OBSERVATION_HISTOGRAMS_SQL),
    (climate.observation_years, climate_sql.OBSERVATION_YEARS_SQL),
    (climate.sunshine_markers, climate_sql.SUNSHINE_MARKERS_SQL),
    (climate.describe_observations, climate_sql.DESCRIBE_OBSERVATIONS_SQL),
    (climate.station_monthly_anomalies, climate_sql.STATION_MONTHLY_ANOMALIES_SQL),
    (climate.station_warming_rates, climate_sql.STATION_WARMING_RATES_SQL),
    (climate.sunshine_imputation_effect, climate_sql.SUNSHINE_IMPUTATION_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, places=6)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "station_id string, yyyy int, mm int, tmax_degc double, tmin_degc double, "
                                       "af_days int, rain_mm double, sun_hours string")


def test_interpolation_in_days(spark):
    rows = [("S", 2023, m, v, None, None, 1.0, None) for m, v in zip(range(1, 6), [None, 0.0, None, 59.0, None])]
    got = climate.imputed(_obs(spark, rows)).orderBy("obs_date").select("tmax_degc", "tmax_filled").collect()
    assert [r[0] for r in got] == [0.0, 0.0, 28.0, 59.0, 59.0]
    assert [r[1] for r in got] == [True, False, True, False, True]


def test_sunshine_median_fill(spark):
    rows = [("S", y, 1, None, None, None, 1.0, s) for y, s in
            [(2000, "10"), (2001, "20"), (2002, "90"), (2003, None), (2004, "55.0*")]]
    got = climate.imputed(_obs(spark, rows)).orderBy("yyyy").select("sun_hours").collect()
    assert [r[0] for r in got] == [10.0, 20.0, 90.0, 20.0, 20.0]


def test_extreme_ties_go_to_earliest(spark):
    d = dt.date
    rows = [("S", 2000, 1, None, None, None, 1.0, None), ("S", 2000, 2, None, 5.0, None, 1.0, None),
            ("S", 2000, 3, None, 5.0, None, 1.0, None)]
    out = climate.extreme_observations_of(climate.clean_observations_of(_obs(spark, rows)))
    low = out.filter(F.col("measure") == "lowest_tmin").first()
    assert low.value == 5.0 and low.obs_date == d(2000, 1, 1)


def test_table_profile_and_null_counts(spark, sf001):
    prof = climate.table_profile(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in prof][:3] == ["station_id", "yyyy", "mm"]
    assert prof[0].column_type == "string" and prof[0].columns == 8
    nulls = {(r.stage, r.column_name): r.missing for r in climate.null_counts(spark, sf001).collect()}
    assert nulls[("raw", "rain_mm")] == 0 and nulls[("clean", "sun_hours")] <= nulls[("raw", "sun_hours")]


def test_station_report_covers_every_station(spark, odd, scratch):
    report = climate.climate_station_report(spark, odd, scratch).toPandas()
    stations = {r.station_id for r in climate.station_months(
        spark.read.parquet(f"{odd}/observations.parquet")).select("station_id").distinct().collect()}
    assert set(report.station_id) == stations
    sections = set(report.section)
    assert {"missing_before_cleaning", "season_mean", "record", "extreme_observation", "extreme_month",
            "extreme_year", "correlation"} <= sections
    extremes = report[report.section == "extreme_observation"]
    lows = extremes[extremes["item"] == "lowest_tmin"].set_index("station_id")["value"]
    expected = climate.extreme_observations(spark, odd).filter("measure = 'lowest_tmin'").toPandas()
    assert dict(lows) == dict(zip(expected.station_id, expected.value))
