"""Monthly station climate records: cleaning, profiling, summaries and extremes.

Raw station-month rows arrive with exact copies, NaN temperatures and sunshine
text that may carry markers ('*' estimated, '#' automatic sensor, '---'
missing). The cleaning job keeps one row per station-month, fills temperatures
by interpolation in elapsed days, fills sunshine with the station's median for
the calendar month, and never fills frost days. The summaries run on the
cleaned rows.

Scale notes: every window and aggregate is keyed by station; a station holds at
most one row per month of its record, so no task grows with the number of
stations. The cleaning job reads the raw table once and shuffles it once by
station for its windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_plain_number, month_name, nan_to_null, plain_number
from tidemark.operators.ranking import order_statistics
from tidemark.operators.stats import (
    equal_width_histogram, missing_counts, pairwise_correlations, table_profile_of,
)
from tidemark.operators.timeseries import extreme_rows, fill_with_group_median, interpolate_by_time, minmax_scaled
from tidemark.plans.ingest import parsed_sunshine
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

KEYS = ["station_id"]
MEASURES = ["tmax_degc", "tmin_degc", "af_days", "rain_mm", "sun_hours"]
CORRELATION_VARIABLES = ["yyyy", "mm", "tmax_degc", "tmin_degc", "af_days", "rain_mm", "sun_hours"]
CLEAN_COLUMNS = ["station_id", "obs_date", "yyyy", "mm", "month_name", "tmax_degc", "tmin_degc",
                 "af_days", "rain_mm", "sun_hours"]
# Meteorological seasons by calendar month.
SEASONS = {"Spring": (3, 4, 5), "Summer": (6, 7, 8), "Autumn": (9, 10, 11), "Winter": (12, 1, 2)}


def station_months(obs: DataFrame) -> DataFrame:
    """One row per station-month (copies once) with a date, NaN as null and sunshine as a plain number.

    Sunshine counts as observed only when its text is a plain decimal number;
    marked values, '---' and other text are missing. Months outside 1-12 cannot
    be dated and are left out.
    """
    once = obs.dropDuplicates(["station_id", "yyyy", "mm"]).filter(F.col("mm").between(1, 12))
    return once.select(
        "station_id", F.make_date("yyyy", "mm", F.lit(1)).alias("obs_date"), "yyyy", "mm",
        nan_to_null("tmax_degc").alias("tmax_degc"), nan_to_null("tmin_degc").alias("tmin_degc"),
        "af_days", nan_to_null("rain_mm").alias("rain_mm"), plain_number("sun_hours").alias("sun_hours"),
    )


def imputed(obs: DataFrame) -> DataFrame:
    """Station-months with filled temperatures and sunshine, and flags for the filled cells."""
    months = station_months(obs)
    return months.select(
        "station_id", "obs_date", "yyyy", "mm", "af_days", "rain_mm",
        interpolate_by_time(months, KEYS, "obs_date", "tmax_degc").alias("tmax_degc"),
        interpolate_by_time(months, KEYS, "obs_date", "tmin_degc").alias("tmin_degc"),
        fill_with_group_median(months, KEYS + ["mm"], "sun_hours").alias("sun_hours"),
        F.col("tmax_degc").isNull().alias("tmax_filled"),
        F.col("tmin_degc").isNull().alias("tmin_filled"),
        F.col("sun_hours").isNull().alias("sun_filled"),
    )


def clean_observations_of(obs: DataFrame) -> DataFrame:
    """Cleaned station-months with full month names, in the clean table's columns."""
    return imputed(obs).select(*[F.col(c) if c != "month_name" else month_name("mm").alias("month_name")
                                 for c in CLEAN_COLUMNS])


def monthly_means_of(clean: DataFrame) -> DataFrame:
    """Mean sunshine, rainfall and frost days per station and calendar month."""
    return clean.groupBy("station_id", "mm").agg(
        F.avg("sun_hours").alias("mean_sun_hours"), F.avg("rain_mm").alias("mean_rain_mm"),
        F.avg(F.col("af_days").cast("double")).alias("mean_af_days"),
    ).select("station_id", "mm", month_name("mm").alias("month_name"),
             "mean_sun_hours", "mean_rain_mm", "mean_af_days")


def annual_totals_of(clean: DataFrame) -> DataFrame:
    """Total sunshine and rainfall and the month count per station and year."""
    return clean.groupBy("station_id", "yyyy").agg(
        F.coalesce(F.sum("sun_hours"), F.lit(0.0)).alias("total_sun_hours"),
        F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("total_rain_mm"),
        F.count(F.lit(1)).alias("months"))


def sunshine_imputation_effect_of(obs: DataFrame) -> DataFrame:
    """Yearly sunshine after cleaning beside the total that keeps marked readings, per station.

    Gaps take the station's median for the calendar month in both totals. They differ only in
    whether readings with a marker count as observed.
    """
    once = obs.dropDuplicates(["station_id", "yyyy", "mm"]).filter(F.col("mm").between(1, 12)).select(
        "station_id", "yyyy", "mm", plain_number("sun_hours").alias("plain"), parsed_sunshine("sun_hours")[0].alias("recorded"))
    group = KEYS + ["mm"]
    filled = once.select("station_id", "yyyy", "plain", "recorded", fill_with_group_median(once, group, "plain").alias("cleaned_hours"),
                         fill_with_group_median(once, group, "recorded").alias("recorded_hours"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return filled.groupBy("station_id", "yyyy").agg(
        total("cleaned_hours").alias("cleaned_total"), total("recorded_hours").alias("recorded_total"),
        F.count_if(F.col("recorded").isNotNull() & F.col("plain").isNull()).alias("marked_months"),
        F.count_if(F.col("recorded").isNull()).alias("missing_months"))


def season_of(month_col) -> F.Column:
    """Meteorological season of a month number."""
    expr = None
    for name, months in SEASONS.items():
        expr = (F.when(month_col.isin(*months), F.lit(name)) if expr is None
                else expr.when(month_col.isin(*months), F.lit(name)))
    return expr


def season_means_of(clean: DataFrame) -> DataFrame:
    """Mean temperatures, rainfall, sunshine and frost per station and season."""
    return clean.groupBy("station_id", season_of(F.col("mm")).alias("season")).agg(
        F.avg("tmax_degc").alias("mean_tmax"), F.avg("tmin_degc").alias("mean_tmin"),
        F.avg("rain_mm").alias("mean_rain_mm"), F.avg("sun_hours").alias("mean_sun_hours"),
        F.avg(F.col("af_days").cast("double")).alias("mean_af_days"))


def annual_frost_days_of(obs: DataFrame) -> DataFrame:
    """Frost-day total, observed months and months per station and year; frost is never filled."""
    months = station_months(obs)
    return months.groupBy("station_id", "yyyy").agg(
        F.sum("af_days").cast("bigint").alias("frost_days"),
        F.count("af_days").alias("observed_months"),
        F.count(F.lit(1)).alias("months"))


def rain_heat_scale_of(means: DataFrame) -> DataFrame:
    """Monthly mean rainfall scaled to 0-1 between each station's driest and wettest month."""
    return means.select("station_id", "mm", "mean_rain_mm",
                        minmax_scaled(KEYS, "mean_rain_mm").alias("scaled"))


def extreme_observations_of(clean: DataFrame) -> DataFrame:
    """Lowest minimum, highest maximum and most frost days per station, earliest month on ties."""
    specs = [("lowest_tmin", "tmin_degc", "min"), ("highest_tmax", "tmax_degc", "max"),
             ("most_frost_days", "af_days", "max")]
    return extreme_rows(clean, KEYS, specs, "obs_date").select(
        "station_id", F.col("name").alias("measure"), "value", F.col("at").alias("obs_date"))


def extreme_months_of(means: DataFrame) -> DataFrame:
    """Highest and lowest calendar month per station for sunshine, rainfall and frost (frost above 0)."""
    frost = means.withColumn("mean_af_days", F.when(F.col("mean_af_days") > 0, F.col("mean_af_days")))
    specs = []
    for measure, column in (("sun_hours", "mean_sun_hours"), ("rain_mm", "mean_rain_mm"),
                            ("af_days", "mean_af_days")):
        specs += [(f"{measure}|highest", column, "max"), (f"{measure}|lowest", column, "min")]
    rows = extreme_rows(frost, KEYS, specs, "mm")
    return rows.select(
        "station_id", F.split("name", r"\|")[0].alias("measure"), F.split("name", r"\|")[1].alias("extreme"),
        F.col("at").alias("mm"), month_name(F.col("at")).alias("month_name"), F.col("value").alias("mean_value"))


def extreme_years_of(totals: DataFrame) -> DataFrame:
    """Sunniest, dullest, wettest and driest year per station, earliest year on ties."""
    specs = [("sunniest", "total_sun_hours", "max"), ("dullest", "total_sun_hours", "min"),
             ("wettest", "total_rain_mm", "max"), ("driest", "total_rain_mm", "min")]
    return extreme_rows(totals, KEYS, specs, "yyyy").select(
        "station_id", F.col("name").alias("extreme"), F.col("at").alias("yyyy"), F.col("value").alias("total"))


def decade_trends_of(clean: DataFrame) -> DataFrame:
    """Mean temperatures per station and decade, with the change in maximum since the first decade."""
    decades = clean.groupBy("station_id", (F.col("yyyy") - F.pmod("yyyy", F.lit(10))).alias("decade")).agg(
        F.avg("tmax_degc").alias("mean_tmax"), F.avg("tmin_degc").alias("mean_tmin"),
        F.count(F.lit(1)).alias("months"))
    first = F.first("mean_tmax").over(Window.partitionBy("station_id").orderBy("decade")
                                      .rowsBetween(Window.unboundedPreceding, 0))
    return decades.select("station_id", F.col("decade").cast("int").alias("decade"), "mean_tmax", "mean_tmin",
                          "months", (F.col("mean_tmax") - first).alias("change_tmax"))


def observation_histograms_of(obs: DataFrame) -> DataFrame:
    """Ten equal-width bins of each raw measure per station."""
    long = station_months(obs).select("station_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES
    ])).alias("p")).select("station_id", "p.measure", "p.value")
    return equal_width_histogram(long, ["station_id", "measure"], "value", 10)


def warming_rates_of(obs: DataFrame) -> DataFrame:
    """Least-squares trend of the annual mean temperatures per station, in degrees per decade.

    Only years with twelve observed values count; nothing is filled, as that would
    distort the trend. The rate needs two such years, its standard error three.
    """
    months = obs.filter(F.col("mm").between(1, 12)).dropDuplicates(["station_id", "yyyy", "mm"])
    measures = {"tmax": "tmax_degc", "tmin": "tmin_degc"}
    values = {m: F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.col(c)) for m, c in measures.items()}
    years = months.groupBy("station_id", "yyyy").agg(
        *[F.when(F.count(v) == 12, F.avg(v)).alias(m) for m, v in values.items()])
    long = years.select("station_id", "yyyy", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("mean")) for m in measures])).alias("p")).select(
        "station_id", "p.measure", "p.mean", F.when(F.col("p.mean").isNotNull(), F.col("yyyy")).alias("year"))
    x = F.col("year").cast("double")
    lines = long.groupBy("station_id", "measure").agg(
        F.count("year").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_sxx("mean", x).alias("sxx"), F.regr_sxy("mean", x).alias("sxy"), F.regr_syy("mean", x).alias("syy"))
    left = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return lines.select(
        "station_id", "measure", "years", "first_year", "last_year",
        F.when(F.col("years") >= 2, 10 * F.col("sxy") / F.col("sxx")).alias("degc_per_decade"),
        F.when(F.col("years") >= 3, 10 * F.sqrt(left / ((F.col("years") - 2) * F.col("sxx")))).alias("std_error"))


def sunshine_markers_of(obs: DataFrame) -> DataFrame:
    """Station-months per sunshine marker, with the first and last year it occurs."""
    once = obs.dropDuplicates(["station_id", "yyyy", "mm"])
    text = F.trim(F.col("sun_hours"))
    marker = (F.when(text.endswith("*"), "estimated").when(text.endswith("#"), "automatic")
              .when(text.isNull() | (text == "---"), "missing").when(is_plain_number(text), "plain")
              .otherwise("invalid"))
    return once.groupBy("station_id", marker.alias("marker")).agg(
        F.count(F.lit(1)).alias("months"), F.min("yyyy").alias("first_year"), F.max("yyyy").alias("last_year"))


def observation_years_of(obs: DataFrame) -> DataFrame:
    """Distinct months present per station and year."""
    return obs.groupBy("station_id", "yyyy").agg(F.countDistinct("mm").alias("months"))


def describe_measures(obs: DataFrame, measures=("yyyy", "mm", "tmax_degc", "tmin_degc", "af_days",
                                                  "rain_mm", "sun_hours")) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure, every row counted.

    Quartiles interpolate linearly between the order statistics at position
    (n - 1) q; those are found exactly by :func:`order_statistics`, so no
    measure's values are gathered into one task.
    """
    spark = obs.sparkSession
    values = {m: (plain_number("sun_hours") if m == "sun_hours" else F.col(m).cast("double")) for m in measures}
    long = obs.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in values.items()
    ])).alias("p")).select("p.measure", "p.value").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max")).collect()
    counts = {r["measure"]: r["count"] for r in moments}
    quartiles = (0.25, 0.5, 0.75)
    requests = set()
    for m, n in counts.items():
        for q in quartiles:
            pos = (n - 1) * q
            lo = int(pos)
            requests.add(((m,), lo + 1))
            requests.add(((m,), min(lo + 2, n)))
    stats = order_statistics(long, ["measure"], ["value"], sorted(requests)) if requests else {}
    rows = []
    for m in measures:
        n = counts.get(m, 0)
        r = next((x for x in moments if x["measure"] == m), None)
        qs = []
        for q in quartiles:
            if n == 0:
                qs.append(None)
                continue
            pos = (n - 1) * q
            lo = int(pos)
            a = stats[((m,), lo + 1)][0]
            b = stats[((m,), min(lo + 2, n))][0]
            qs.append(a + (b - a) * (pos - lo))
        rows.append((m, n, r["mean"] if r else None, r["std"] if r else None, r["min"] if r else None,
                     *qs, r["max"] if r else None))
    schema = ("measure string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- queries

def _obs(spark, data_dir):
    return read_table(spark, data_dir, "observations")


def clean_climate_observations(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean station-months, written as a table partitioned by station and read back."""
    target = (target_dir or work_dir(spark, "clean-observations")).rstrip("/") + "/clean_observations"
    clean = clean_observations_of(_obs(spark, data_dir))
    clean.write.mode("overwrite").partitionBy("station_id").parquet(target)
    return spark.read.schema(clean.schema).parquet(target).select(*CLEAN_COLUMNS)


def impute_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures filled by time interpolation, with flags for filled values."""
    return imputed(_obs(spark, data_dir)).select("station_id", "obs_date", "tmax_degc", "tmin_degc",
                                                 "tmax_filled", "tmin_filled")


def impute_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunshine filled with the station's calendar-month median, with flags for filled values."""
    return imputed(_obs(spark, data_dir)).select("station_id", "obs_date", "sun_hours", "sun_filled")


def observation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of each raw measure per station."""
    return observation_histograms_of(_obs(spark, data_dir))


def climate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of year, month and the five measures per station, after cleaning."""
    return pairwise_correlations(clean_observations_of(_obs(spark, data_dir)), KEYS, CORRELATION_VARIABLES)


def monthly_climate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sunshine, rainfall and frost days per station and calendar month."""
    return monthly_means_of(clean_observations_of(_obs(spark, data_dir)))


def annual_climate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sunshine and rainfall per station and year."""
    return annual_totals_of(clean_observations_of(_obs(spark, data_dir)))


def sunshine_imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sunshine totals with marked readings replaced by medians and with them kept, to tell trends from filled values."""
    return sunshine_imputation_effect_of(read_table(spark, data_dir, "observations"))


def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures, rainfall, sunshine and frost per station and season."""
    return season_means_of(clean_observations_of(_obs(spark, data_dir)))


def annual_frost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly frost-day totals per station with the months observed."""
    return annual_frost_days_of(_obs(spark, data_dir))


def rain_heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rainfall per station scaled to 0-1."""
    return rain_heat_scale_of(monthly_means_of(clean_observations_of(_obs(spark, data_dir))))


def extreme_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and value of each station's temperature and frost extremes."""
    return extreme_observations_of(clean_observations_of(_obs(spark, data_dir)))


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest calendar month per station and measure."""
    return extreme_months_of(monthly_means_of(clean_observations_of(_obs(spark, data_dir))))


def extreme_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunniest, dullest, wettest and driest year per station."""
    return extreme_years_of(annual_totals_of(clean_observations_of(_obs(spark, data_dir))))


def station_decade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures per station and decade, and the warming since the first decade."""
    return decade_trends_of(clean_observations_of(_obs(spark, data_dir)))


def station_warming_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of annual mean temperatures per station, in degrees per decade with its standard error."""
    return warming_rates_of(_obs(spark, data_dir))


def observation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct years of record per station."""
    return observation_years_of(_obs(spark, data_dir))


def sunshine_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunshine values per marker and station."""
    return sunshine_markers_of(_obs(spark, data_dir))


def describe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of every climate measure."""
    return describe_measures(_obs(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str, table: str = "observations") -> DataFrame:
    """Row count, column count, type and non-null count of every column of a table."""
    return table_profile_of(read_table(spark, data_dir, table))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per observation column as stored and after cleaning."""
    raw = _obs(spark, data_dir)
    before = missing_counts(raw, "raw", {"sun_hours": F.col("sun_hours") == "---"})
    after = missing_counts(clean_observations_of(raw), "clean")
    return before.unionByName(after)


def climate_station_report(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The whole station analysis end to end, as one long table of findings per station.

    Profiles the delivered months (missing values per measure), cleans the
    records once (written to a table so the summaries share it), then stacks
    each station's record length, seasonal means, extremes of observations,
    months and years, and correlations of the temperatures and frost days.
    Columns: station_id, section, item, value, detail.
    """
    target = (target_dir or work_dir(spark, "station-report")).rstrip("/")
    raw = _obs(spark, data_dir)
    clean_observations_of(raw).write.mode("overwrite").parquet(f"{target}/clean")
    clean = spark.read.parquet(f"{target}/clean")
    means = monthly_means_of(clean)
    totals = annual_totals_of(clean)
    record = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("yyyy").alias("a"), F.max("yyyy").alias("b"))
    delivered = station_months(raw)
    missing = delivered.groupBy("station_id").agg(
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("_rows"))
    seasons = season_means_of(clean)
    parts = [
        missing.select("station_id", F.explode(F.array(*[
            F.struct(F.lit(m).alias("item"), F.col(m).cast("double").alias("value")) for m in MEASURES
        ])).alias("p"), "_rows").select(
            "station_id", F.lit("missing_before_cleaning").alias("section"), "p.item", "p.value",
            F.format_string("of %d months", "_rows").alias("detail")),
        seasons.select("station_id", "season", F.explode(F.array(*[
            F.struct(F.lit(c).alias("item"), F.col(c).alias("value"))
            for c in ("mean_tmax", "mean_tmin", "mean_rain_mm", "mean_sun_hours", "mean_af_days")
        ])).alias("p")).select(
            "station_id", F.lit("season_mean").alias("section"), F.concat_ws(":", "season", "p.item").alias("item"),
            "p.value", F.lit(None).cast("string").alias("detail")),
        record.select("station_id", F.lit("record").alias("section"), F.lit("months").alias("item"),
                      F.col("n").cast("double").alias("value"),
                      F.format_string("%d-%d", "a", "b").alias("detail")),
        extreme_observations_of(clean).select("station_id", F.lit("extreme_observation").alias("section"),
                                              F.col("measure").alias("item"), "value",
                                              F.date_format("obs_date", "yyyy-MM").alias("detail")),
        extreme_months_of(means).select("station_id", F.lit("extreme_month").alias("section"),
                                        F.concat_ws(":", "measure", "extreme").alias("item"),
                                        F.col("mean_value").alias("value"), F.col("month_name").alias("detail")),
        extreme_years_of(totals).select("station_id", F.lit("extreme_year").alias("section"),
                                        F.col("extreme").alias("item"), F.col("total").alias("value"),
                                        F.col("yyyy").cast("string").alias("detail")),
        pairwise_correlations(clean, KEYS, ["tmax_degc", "tmin_degc", "af_days"]).select(
            "station_id", F.lit("correlation").alias("section"),
            F.concat_ws("~", "var_a", "var_b").alias("item"), F.col("r").alias("value"),
            F.col("n").cast("string").alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_anomalies_of(clean: DataFrame) -> DataFrame:
    """Each cleaned station-month minus that station's mean for the same calendar month.

    The climatology is a window over (station, calendar month), which holds one
    row per year of record.
    """
    w = Window.partitionBy("station_id", "mm")
    return clean.select(
        "station_id", "obs_date", "yyyy", "mm",
        *[(F.col(c) - F.avg(c).over(w)).alias(name) for c, name in
          (("tmax_degc", "tmax_anomaly"), ("tmin_degc", "tmin_anomaly"),
           ("rain_mm", "rain_anomaly"), ("sun_hours", "sun_anomaly"))])


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, rainfall and sunshine of every station-month against the station's monthly climatology."""
    return monthly_anomalies_of(clean_observations_of(_obs(spark, data_dir)))
