"""Reference SQL (DuckDB dialect) for the sales and RFM jobs, used by the tests as an independent check.

Quintile scores here come from ranks over all customers (a single sort), the
direct reading of the definition that the distributed jobs avoid.
"""

_KEPT = """
kept AS (SELECT DISTINCT ON (transaction_id) * FROM transactions WHERE is_returned = 0)
"""


def _metrics(keys: str = "", source: str = "kept", snapshot: str | None = None, prefix: str = "") -> str:
    """CTEs ``{prefix}per``, ``{prefix}metrics``, ``{prefix}ranked`` and ``{prefix}scored`` over ``source``.

    ``snapshot`` is the snapshot date expression; by default the latest date
    of the group plus one day.
    """
    part = f"PARTITION BY {keys}" if keys else ""
    key_sel = f"{keys}, " if keys else ""
    snap = snapshot or f"(max(last_date) OVER ({part}) + 1)"
    return f"""
{prefix}per AS (SELECT {key_sel}customer_id, max(date) AS last_date, count(*)::BIGINT AS frequency,
               CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
        FROM {source} GROUP BY {key_sel}customer_id),
{prefix}metrics AS (SELECT {key_sel}customer_id,
                   CAST({snap} - last_date AS INTEGER) AS recency,
                   frequency, monetary FROM {prefix}per),
{prefix}ranked AS (SELECT *, count(*) OVER ({part}) AS n,
                  rank() OVER ({part} ORDER BY recency) AS rr,
                  rank() OVER ({part} ORDER BY monetary) AS rm,
                  row_number() OVER ({part} ORDER BY frequency, customer_id) AS rf
           FROM {prefix}metrics),
{prefix}scored AS (SELECT {key_sel}customer_id, recency, frequency, monetary,
                  CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (rr - 1) / (n - 1))) END AS INTEGER)
                      AS r_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (rf - 1) / (n - 1))) END AS INTEGER) AS f_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (rm - 1) / (n - 1))) END AS INTEGER) AS m_score
           FROM {prefix}ranked)
"""


RFM_METRICS_SQL = "WITH " + _KEPT + "," + _metrics() + "SELECT * FROM metrics"

_SCORES_SELECT = """
SELECT {keys}customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total
FROM scored"""

RFM_SCORES_SQL = "WITH " + _KEPT + "," + _metrics() + _SCORES_SELECT.format(keys="")

RFM_BY_REGION_SQL = ("WITH " + _KEPT
                     + ", kept_region AS (SELECT * REPLACE (trim(region) AS region) FROM kept"
                       " WHERE region IS NOT NULL),"
                     + _metrics("region", "kept_region")
                     + _SCORES_SELECT.format(keys="region, "))

CUSTOMER_PROFILE_RFM_SQL = "WITH " + _KEPT + "," + _metrics() + """,
scores AS (""" + _SCORES_SELECT.format(keys="") + """)
SELECT c.customer_id, c.region, c.join_date, c.age_band, s.recency, s.frequency, s.monetary,
       s.r_score, s.f_score, s.m_score, s.rfm_score, s.rfm_total
FROM retail_customers c LEFT JOIN scores s USING (customer_id)"""

DAILY_REVENUE_SERIES_SQL = "WITH " + _KEPT + """
SELECT date AS ds, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       ln(1 + CAST(coalesce(sum(revenue), 0) AS DOUBLE)) AS y
FROM kept GROUP BY date ORDER BY ds"""

CATEGORY_SEASONALITY_SQL = "WITH " + _KEPT + """,
m AS (SELECT lower(trim(category)) AS category, CAST(month(date) AS INTEGER) AS month,
             CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
      FROM kept GROUP BY 1, 2)
SELECT category, month, revenue,
       CASE WHEN avg(revenue::DOUBLE) OVER (PARTITION BY category) <> 0
            THEN revenue::DOUBLE / avg(revenue::DOUBLE) OVER (PARTITION BY category) END AS seasonal_index
FROM m"""

RETURN_RATES_SQL = """
WITH once AS (SELECT DISTINCT ON (transaction_id) * FROM transactions)
SELECT lower(trim(category)) AS category, trim(region) AS region, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE is_returned = 1)::BIGINT AS returned_lines,
       (count(*) FILTER (WHERE is_returned = 1))::DOUBLE / count(*) AS return_rate,
       coalesce(sum(quantity) FILTER (WHERE is_returned = 1), 0)::BIGINT AS units_returned,
       coalesce(sum(unit_price * quantity) FILTER (WHERE is_returned = 1), 0)::DOUBLE
         / nullif(coalesce(sum(unit_price * quantity), 0)::DOUBLE, 0) AS returned_value_rate
FROM once GROUP BY 1, 2"""

_SEGMENTS = "WITH " + _KEPT + "," + _metrics() + """,
scores AS (""" + _SCORES_SELECT.format(keys="") + """),
stand AS (SELECT *, CAST(floor((rfm_total - 3) * 5 / 13) AS INTEGER) AS c0 FROM scores),
ren AS (SELECT c0, CAST(row_number() OVER (ORDER BY avg(rfm_total) DESC, c0) - 1 AS INTEGER) AS cluster
        FROM stand GROUP BY c0),
seg AS (SELECT s.*, r.cluster,
               ['Champions', 'Loyal Customers', 'At-Risk', 'Lost', 'New Customers'][r.cluster + 1] AS segment
        FROM stand s JOIN ren r USING (c0))
"""

LABEL_RFM_SEGMENTS_SQL = _SEGMENTS + "SELECT customer_id, rfm_total, cluster, segment FROM seg"

SEGMENT_SUMMARY_SQL = _SEGMENTS + """,
agg AS (SELECT segment, count(*)::BIGINT AS customers, round_even(avg(recency)::DOUBLE, 2) AS avg_recency,
               round_even(avg(frequency)::DOUBLE, 2) AS avg_frequency,
               round_even(avg(monetary)::DOUBLE, 2) AS avg_monetary,
               round_even(sum(monetary)::DOUBLE, 2) AS total_revenue
        FROM seg GROUP BY segment)
SELECT *, round_even(total_revenue * 100 / sum(total_revenue) OVER (), 1) AS revenue_pct
FROM agg ORDER BY total_revenue DESC"""

STANDARDIZED_RFM_SQL = "WITH " + _KEPT + "," + _metrics() + """
SELECT customer_id,
       CASE WHEN stddev_pop(recency) OVER () > 0
            THEN (recency - avg(recency) OVER ()) / stddev_pop(recency) OVER () ELSE 0.0 END AS z_recency,
       CASE WHEN stddev_pop(frequency) OVER () > 0
            THEN (frequency - avg(frequency) OVER ()) / stddev_pop(frequency) OVER () ELSE 0.0 END AS z_frequency,
       CASE WHEN stddev_pop(monetary::DOUBLE) OVER () > 0
            THEN (monetary::DOUBLE - avg(monetary::DOUBLE) OVER ()) / stddev_pop(monetary::DOUBLE) OVER ()
            ELSE 0.0 END AS z_monetary
FROM metrics"""

SEGMENT_HISTOGRAMS_SQL = _SEGMENTS + """,
long AS (SELECT segment, 'recency' AS metric, recency::DOUBLE AS v FROM seg
         UNION ALL SELECT segment, 'frequency', frequency::DOUBLE FROM seg
         UNION ALL SELECT segment, 'monetary', monetary::DOUBLE FROM seg),
rng AS (SELECT segment, metric,
               CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo,
               CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi
        FROM long GROUP BY 1, 2),
cnt AS (SELECT l.segment, l.metric, CAST(least(floor(30 * (l.v - r.lo) / (r.hi - r.lo)) + 1, 30) AS INTEGER) AS bin,
               count(*) AS c
        FROM long l JOIN rng r USING (segment, metric) GROUP BY 1, 2, 3),
grid AS (SELECT segment, metric, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(1, 31) t(b))
SELECT g.segment, g.metric, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS lower,
       CASE WHEN g.bin = 30 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 30 END AS upper,
       coalesce(c.c, 0)::BIGINT AS customers
FROM grid g LEFT JOIN cnt c USING (segment, metric, bin)"""


def _segments(source: str, snapshot: str, prefix: str) -> str:
    """CTEs ending in ``{prefix}seg``: the rule-based segment of every customer scored on ``source``."""
    return _metrics("", source, snapshot, prefix) + f""",
{prefix}tot AS (SELECT customer_id, r_score + f_score + m_score AS rfm_total FROM {prefix}scored),
{prefix}stand AS (SELECT *, CAST(floor((rfm_total - 3) * 5 / 13) AS INTEGER) AS c0 FROM {prefix}tot),
{prefix}ren AS (SELECT c0, CAST(row_number() OVER (ORDER BY avg(rfm_total) DESC, c0) - 1 AS INTEGER) AS cl
                FROM {prefix}stand GROUP BY c0),
{prefix}seg AS (SELECT s.customer_id,
                       ['Champions', 'Loyal Customers', 'At-Risk', 'Lost', 'New Customers'][r.cl + 1] AS segment
                FROM {prefix}stand s JOIN {prefix}ren r USING (c0))"""


SEGMENT_TRANSITIONS_SQL = ("WITH " + _KEPT + """,
bounds AS (SELECT max(date) + 1 AS latest FROM kept),
marks AS (SELECT latest, CAST(latest - INTERVAL 3 MONTH AS DATE) AS earlier FROM bounds),
kept_before AS (SELECT k.* FROM kept k, marks WHERE k.date < marks.earlier),""" + _segments(
    "kept", "(SELECT latest FROM marks)", "now_") + "," + _segments(
    "kept_before", "(SELECT earlier FROM marks)", "old_") + """
SELECT o.segment AS from_segment, n.segment AS to_segment, count(*)::BIGINT AS customers
FROM now_seg n LEFT JOIN old_seg o USING (customer_id)
GROUP BY 1, 2""")

CUSTOMER_REVENUE_CONCENTRATION_SQL = "WITH " + _KEPT + "," + _metrics() + """
SELECT customer_id, monetary, revenue_rank, 100.0 * revenue_rank / count(*) OVER ()::DOUBLE AS customer_pct,
       cumulative_revenue, 100 * cumulative_revenue::DOUBLE / nullif(sum(monetary) OVER ()::DOUBLE, 0) AS revenue_pct
FROM (SELECT customer_id, monetary, row_number() OVER (ORDER BY monetary DESC, customer_id) AS revenue_rank,
             sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
      FROM metrics)"""

SALES_STAR_SCHEMA_SQL = """
WITH lines AS (SELECT customer_id, count(DISTINCT transaction_id) AS sales_lines FROM transactions GROUP BY 1)
SELECT row_number() OVER (ORDER BY join_date NULLS LAST, customer_id) AS customer_key, customer_id,
       lower(trim(region)) AS region, join_date, age_band, coalesce(sales_lines, 0)::BIGINT AS sales_lines
FROM retail_customers FULL JOIN lines USING (customer_id)"""

REVENUE_UPLIFT_SQL = """
WITH names AS (SELECT unnest(['Electronics', 'Apparel', 'Home & Living', 'Outdoor', 'Personal Care', 'Books & Media',
                              'Games & Toys', 'Pantry']) AS name),
lines AS (SELECT DISTINCT ON (transaction_id) name AS category, date, revenue, unit_price * quantity * (1 - is_returned) AS listed
          FROM transactions JOIN names ON lower(trim(category)) = lower(name)
          WHERE unit_price >= 0 AND revenue >= 0 AND quantity >= 1 AND is_returned IN (0, 1))
SELECT category, CAST(date_trunc('month', date) AS DATE) AS sale_month, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE revenue <> listed)::BIGINT AS differing_lines,
       CAST(sum(listed) AS DECIMAL(28,2)) AS list_revenue, CAST(sum(revenue) AS DECIMAL(28,2)) AS booked_revenue,
       sum(revenue)::DOUBLE / nullif(sum(listed)::DOUBLE, 0) AS uplift_ratio
FROM lines GROUP BY 1, 2"""
