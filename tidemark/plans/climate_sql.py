"""Reference SQL (DuckDB dialect) for the climate jobs, used by the tests as an independent check."""

_MONTHS = r"""
months AS (
  SELECT station_id, make_date(yyyy, mm, 1) AS obs_date, yyyy, mm,
         CASE WHEN isnan(tmax_degc) THEN NULL ELSE tmax_degc END AS tmax_degc,
         CASE WHEN isnan(tmin_degc) THEN NULL ELSE tmin_degc END AS tmin_degc,
         af_days, rain_mm,
         CASE WHEN regexp_full_match(sun_hours, '-?[0-9]+(\.[0-9]+)?') THEN CAST(sun_hours AS DOUBLE) END AS sun_hours
  FROM (SELECT DISTINCT ON (station_id, yyyy, mm) * FROM observations)
  WHERE mm BETWEEN 1 AND 12)
"""


def _interp(col: str) -> str:
    return f"""
    coalesce({col},
      CASE WHEN p_{col}_d IS NOT NULL AND n_{col}_d IS NOT NULL AND n_{col}_d > p_{col}_d
           THEN p_{col}_v + (n_{col}_v - p_{col}_v) * (obs_date - p_{col}_d) / (n_{col}_d - p_{col}_d) END,
      p_{col}_v, n_{col}_v)"""


def _neighbours(col: str) -> str:
    back = "PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ahead = "PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return f"""
    max(CASE WHEN {col} IS NOT NULL THEN obs_date END) OVER ({back}) AS p_{col}_d,
    last_value({col} IGNORE NULLS) OVER ({back}) AS p_{col}_v,
    min(CASE WHEN {col} IS NOT NULL THEN obs_date END) OVER ({ahead}) AS n_{col}_d,
    first_value({col} IGNORE NULLS) OVER ({ahead}) AS n_{col}_v"""


_FILLED = "WITH " + _MONTHS + f""",
med AS (SELECT station_id, mm, median(sun_hours) AS med FROM months GROUP BY 1, 2),
nb AS (SELECT m.*, {_neighbours("tmax_degc")}, {_neighbours("tmin_degc")} FROM months m),
filled AS (
  SELECT nb.station_id, nb.obs_date, nb.yyyy, nb.mm, monthname(nb.obs_date) AS month_name,
         {_interp("tmax_degc")} AS tmax_degc, {_interp("tmin_degc")} AS tmin_degc,
         nb.af_days, nb.rain_mm, coalesce(nb.sun_hours, med.med) AS sun_hours,
         nb.tmax_degc IS NULL AS tmax_filled, nb.tmin_degc IS NULL AS tmin_filled,
         nb.sun_hours IS NULL AS sun_filled
  FROM nb LEFT JOIN med USING (station_id, mm)),
clean AS (SELECT station_id, obs_date, yyyy, mm, month_name, tmax_degc, tmin_degc, af_days, rain_mm, sun_hours
          FROM filled),
monthly AS (SELECT station_id, mm, monthname(make_date(2000, mm, 1)) AS month_name,
                   avg(sun_hours) AS mean_sun_hours, avg(rain_mm) AS mean_rain_mm,
                   avg(af_days::DOUBLE) AS mean_af_days
            FROM clean GROUP BY 1, 2),
annual AS (SELECT station_id, yyyy, coalesce(sum(sun_hours), 0.0) AS total_sun_hours,
                  coalesce(sum(rain_mm), 0.0) AS total_rain_mm, count(*)::BIGINT AS months
           FROM clean GROUP BY 1, 2)
"""

CLEAN_CLIMATE_OBSERVATIONS_SQL = _FILLED + "SELECT * FROM clean"

IMPUTE_TEMPERATURES_SQL = _FILLED + """
SELECT station_id, obs_date, tmax_degc, tmin_degc, tmax_filled, tmin_filled FROM filled"""

IMPUTE_SUNSHINE_SQL = _FILLED + "SELECT station_id, obs_date, sun_hours, sun_filled FROM filled"

MONTHLY_CLIMATE_MEANS_SQL = _FILLED + "SELECT * FROM monthly"

ANNUAL_CLIMATE_TOTALS_SQL = _FILLED + "SELECT * FROM annual"

SEASON_MEANS_SQL = _FILLED + """
SELECT station_id,
       CASE WHEN mm IN (3, 4, 5) THEN 'Spring' WHEN mm IN (6, 7, 8) THEN 'Summer'
            WHEN mm IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season,
       avg(tmax_degc) AS mean_tmax, avg(tmin_degc) AS mean_tmin, avg(rain_mm) AS mean_rain_mm,
       avg(sun_hours) AS mean_sun_hours, avg(af_days::DOUBLE) AS mean_af_days
FROM clean GROUP BY 1, 2"""

ANNUAL_FROST_DAYS_SQL = "WITH " + _MONTHS + """
SELECT station_id, yyyy, sum(af_days)::BIGINT AS frost_days, count(af_days)::BIGINT AS observed_months,
       count(*)::BIGINT AS months
FROM months GROUP BY 1, 2"""

RAIN_HEAT_SCALE_SQL = _FILLED + """
SELECT station_id, mm, mean_rain_mm,
       CASE WHEN mean_rain_mm IS NOT NULL THEN
         CASE WHEN max(mean_rain_mm) OVER w > min(mean_rain_mm) OVER w
              THEN (mean_rain_mm - min(mean_rain_mm) OVER w) / (max(mean_rain_mm) OVER w - min(mean_rain_mm) OVER w)
              ELSE 0.0 END END AS scaled
FROM monthly WINDOW w AS (PARTITION BY station_id)"""

EXTREME_OBSERVATIONS_SQL = _FILLED + """
SELECT station_id, measure, value, obs_date FROM (
  SELECT station_id, 'lowest_tmin' AS measure, tmin_degc AS value, obs_date,
         row_number() OVER (PARTITION BY station_id ORDER BY tmin_degc, obs_date) AS rn
  FROM clean WHERE tmin_degc IS NOT NULL
  UNION ALL
  SELECT station_id, 'highest_tmax', tmax_degc, obs_date,
         row_number() OVER (PARTITION BY station_id ORDER BY tmax_degc DESC, obs_date)
  FROM clean WHERE tmax_degc IS NOT NULL
  UNION ALL
  SELECT station_id, 'most_frost_days', af_days::DOUBLE, obs_date,
         row_number() OVER (PARTITION BY station_id ORDER BY af_days DESC, obs_date)
  FROM clean WHERE af_days IS NOT NULL)
WHERE rn = 1"""

EXTREME_MONTHS_SQL = _FILLED + """,
long AS (
  SELECT station_id, 'sun_hours' AS measure, mm, month_name, mean_sun_hours AS v FROM monthly
  UNION ALL SELECT station_id, 'rain_mm', mm, month_name, mean_rain_mm FROM monthly
  UNION ALL SELECT station_id, 'af_days', mm, month_name, mean_af_days FROM monthly WHERE mean_af_days > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY v DESC, mm) AS hi,
            row_number() OVER (PARTITION BY station_id, measure ORDER BY v, mm) AS lo
  FROM long WHERE v IS NOT NULL)
SELECT station_id, measure, 'highest' AS extreme, mm, month_name, v AS mean_value FROM ranked WHERE hi = 1
UNION ALL
SELECT station_id, measure, 'lowest', mm, month_name, v FROM ranked WHERE lo = 1"""

EXTREME_YEARS_SQL = _FILLED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY total_sun_hours DESC, yyyy) AS s1,
            row_number() OVER (PARTITION BY station_id ORDER BY total_sun_hours, yyyy) AS s2,
            row_number() OVER (PARTITION BY station_id ORDER BY total_rain_mm DESC, yyyy) AS r1,
            row_number() OVER (PARTITION BY station_id ORDER BY total_rain_mm, yyyy) AS r2
  FROM annual)
SELECT station_id, 'sunniest' AS extreme, yyyy, total_sun_hours AS total FROM ranked WHERE s1 = 1
UNION ALL SELECT station_id, 'dullest', yyyy, total_sun_hours FROM ranked WHERE s2 = 1
UNION ALL SELECT station_id, 'wettest', yyyy, total_rain_mm FROM ranked WHERE r1 = 1
UNION ALL SELECT station_id, 'driest', yyyy, total_rain_mm FROM ranked WHERE r2 = 1"""

STATION_DECADE_TRENDS_SQL = _FILLED + """,
dec AS (SELECT station_id, CAST(yyyy - yyyy % 10 AS INTEGER) AS decade, avg(tmax_degc) AS mean_tmax,
               avg(tmin_degc) AS mean_tmin, count(*)::BIGINT AS months FROM clean GROUP BY 1, 2)
SELECT station_id, decade, mean_tmax, mean_tmin, months,
       mean_tmax - first_value(mean_tmax) OVER (PARTITION BY station_id ORDER BY decade) AS change_tmax
FROM dec"""

CLIMATE_CORRELATIONS_SQL = _FILLED + ",\n" + "pairs AS (\n" + "\n  UNION ALL ".join(
    f"""SELECT station_id, '{a}' AS var_a, '{b}' AS var_b, regr_count({b}::DOUBLE, {a}::DOUBLE) AS n,
         regr_sxy({b}::DOUBLE, {a}::DOUBLE) AS sxy, regr_sxx({b}::DOUBLE, {a}::DOUBLE) AS sxx,
         regr_syy({b}::DOUBLE, {a}::DOUBLE) AS syy FROM clean GROUP BY station_id"""
    for i, a in enumerate(["yyyy", "mm", "tmax_degc", "tmin_degc", "af_days", "rain_mm", "sun_hours"])
    for b in ["yyyy", "mm", "tmax_degc", "tmin_degc", "af_days", "rain_mm", "sun_hours"][i + 1:]
) + """)
SELECT station_id, var_a, var_b,
       CASE WHEN n >= 2 AND sxx * syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r,
       n::BIGINT AS n
FROM pairs"""

OBSERVATION_HISTOGRAMS_SQL = "WITH " + _MONTHS + """,
long AS (
  SELECT station_id, 'tmax_degc' AS measure, tmax_degc AS v FROM months
  UNION ALL SELECT station_id, 'tmin_degc', tmin_degc FROM months
  UNION ALL SELECT station_id, 'af_days', af_days::DOUBLE FROM months
  UNION ALL SELECT station_id, 'rain_mm', rain_mm FROM months
  UNION ALL SELECT station_id, 'sun_hours', sun_hours FROM months),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
rng AS (SELECT station_id, measure,
               CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo,
               CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi
        FROM vals GROUP BY 1, 2),
binned AS (SELECT v.station_id, v.measure,
                  CAST(least(floor(10 * (v.v - r.lo) / (r.hi - r.lo)) + 1, 10) AS INTEGER) AS bin
           FROM vals v JOIN rng r USING (station_id, measure)),
counts AS (SELECT station_id, measure, bin, count(*) AS c FROM binned GROUP BY 1, 2, 3),
grid AS (SELECT station_id, measure, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(1, 11) t(b))
SELECT g.station_id, g.measure, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lower,
       CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS upper,
       coalesce(c.c, 0)::BIGINT AS observations
FROM grid g LEFT JOIN counts c USING (station_id, measure, bin)"""

OBSERVATION_YEARS_SQL = """
SELECT station_id, yyyy, count(DISTINCT mm)::BIGINT AS months FROM observations GROUP BY 1, 2"""

SUNSHINE_MARKERS_SQL = r"""
WITH once AS (SELECT DISTINCT ON (station_id, yyyy, mm) * FROM observations),
m AS (SELECT station_id, yyyy,
             CASE WHEN trim(sun_hours) LIKE '%*' THEN 'estimated' WHEN trim(sun_hours) LIKE '%#' THEN 'automatic'
                  WHEN sun_hours IS NULL OR trim(sun_hours) = '---' THEN 'missing'
                  WHEN regexp_full_match(trim(sun_hours), '-?[0-9]+(\.[0-9]+)?') THEN 'plain'
                  ELSE 'invalid' END AS marker
      FROM once)
SELECT station_id, marker, count(*)::BIGINT AS months, min(yyyy) AS first_year, max(yyyy) AS last_year
FROM m GROUP BY 1, 2"""

DESCRIBE_OBSERVATIONS_SQL = r"""
WITH long AS (
  SELECT 'yyyy' AS measure, yyyy::DOUBLE AS v FROM observations
  UNION ALL SELECT 'mm', mm::DOUBLE FROM observations
  UNION ALL SELECT 'tmax_degc', tmax_degc FROM observations
  UNION ALL SELECT 'tmin_degc', tmin_degc FROM observations
  UNION ALL SELECT 'af_days', af_days::DOUBLE FROM observations
  UNION ALL SELECT 'rain_mm', rain_mm FROM observations
  UNION ALL SELECT 'sun_hours', CASE WHEN regexp_full_match(sun_hours, '-?[0-9]+(\.[0-9]+)?')
                                     THEN CAST(sun_hours AS DOUBLE) END FROM observations)
SELECT measure, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)) GROUP BY measure"""

STATION_MONTHLY_ANOMALIES_SQL = _FILLED + """
SELECT station_id, obs_date, yyyy, mm,
       tmax_degc - avg(tmax_degc) OVER w AS tmax_anomaly, tmin_degc - avg(tmin_degc) OVER w AS tmin_anomaly,
       rain_mm - avg(rain_mm) OVER w AS rain_anomaly, sun_hours - avg(sun_hours) OVER w AS sun_anomaly
FROM clean WINDOW w AS (PARTITION BY station_id, mm)"""

STATION_WARMING_RATES_SQL = """
WITH months AS (SELECT DISTINCT station_id, yyyy, mm, tmax_degc, tmin_degc FROM observations WHERE mm BETWEEN 1 AND 12),
long AS (SELECT station_id, yyyy, 'tmax' AS measure, tmax_degc AS v FROM months
         UNION ALL SELECT station_id, yyyy, 'tmin', tmin_degc FROM months),
years AS (SELECT station_id, measure, yyyy, avg(v) FILTER (isfinite(v)) AS y, count(*) FILTER (isfinite(v)) AS n
          FROM long GROUP BY ALL),
full_years AS (SELECT station_id, measure, yyyy, y FROM years WHERE n = 12),
line AS (SELECT station_id, measure, count(*) AS n, min(yyyy) AS a, max(yyyy) AS b, regr_slope(y, yyyy) AS slope,
                regr_intercept(y, yyyy) AS base, regr_sxx(y, yyyy) AS sxx FROM full_years GROUP BY ALL),
errors AS (SELECT station_id, measure, sum(power(y - base - slope * yyyy, 2)) AS r
           FROM full_years JOIN line USING (station_id, measure) GROUP BY ALL)
SELECT s.station_id, s.measure, coalesce(n, 0)::BIGINT AS years, a AS first_year, b AS last_year,
       CASE WHEN n >= 2 THEN 10 * slope END AS degc_per_decade,
       CASE WHEN n >= 3 THEN 10 * sqrt(r / ((n - 2) * sxx)) END AS std_error
FROM (SELECT DISTINCT station_id, measure FROM long) s LEFT JOIN line USING (station_id, measure)
LEFT JOIN errors USING (station_id, measure)
"""

SUNSHINE_IMPUTATION_EFFECT_SQL = r"""
WITH once AS (
  SELECT station_id, yyyy, mm, regexp_full_match(sun_hours, '.*[*#]') AS marked,
         TRY_CAST(nullif(regexp_extract(sun_hours, '^(-?[0-9]+(\.[0-9]+)?)[*#]?$', 1), '') AS DOUBLE) AS hours
  FROM (SELECT DISTINCT ON (station_id, yyyy, mm) * FROM observations) WHERE mm BETWEEN 1 AND 12),
filled AS (
  SELECT *, coalesce(CASE WHEN NOT marked THEN hours END, median(CASE WHEN NOT marked THEN hours END) OVER same) AS cleaned,
         coalesce(hours, median(hours) OVER same) AS recorded
  FROM once WINDOW same AS (PARTITION BY station_id, mm))
SELECT station_id, yyyy, coalesce(sum(cleaned), 0) AS cleaned_total, coalesce(sum(recorded), 0) AS recorded_total,
       count(*) FILTER (WHERE marked AND hours IS NOT NULL)::BIGINT AS marked_months,
       count(*) FILTER (WHERE hours IS NULL)::BIGINT AS missing_months
FROM filled GROUP BY 1, 2"""
