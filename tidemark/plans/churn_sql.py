"""Reference SQL (DuckDB dialect) for the churn jobs, used by the tests as an independent check.

Each constant computes the same result as the job of the same name over views
named after the raw tables. Rounding is done in integer arithmetic so that the
reference rounds exactly half up, as the jobs do.
"""


def _pct(part: str, whole: str, scale: int = 2, precision: int = 5) -> str:
    """SQL for 100 x part / whole rounded half up, from integer counts."""
    factor = 2 * 100 * 10 ** scale
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CAST(({factor}::HUGEINT * ({part}) + ({whole})) // (2 * ({whole})) AS DECIMAL(38,0))"
            f" * {unit} AS DECIMAL({precision},{scale}))")


def _avg2(total: str, count: str, precision: int = 10) -> str:
    """SQL for a decimal(.,2) sum over a count, rounded half away from zero to 2 places."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count})))"
            f" AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2))")


def _lift(churned: str, customers: str, total: str, total_churned: str) -> str:
    num = f"(({churned})::HUGEINT * ({total}))"
    den = f"(({customers})::HUGEINT * ({total_churned}))"
    return (f"CASE WHEN {den} > 0 THEN CAST(CAST((200 * {num} + {den}) // (2 * {den}) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL(10,2)) END")


CHURN_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE churn)::BIGINT AS churned,
       {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS churn_rate_pct,
       CAST(round(12 * sum(monthly_charges) FILTER (WHERE churn), 0) AS DECIMAL(20,0)) AS annual_revenue_lost
FROM subscribers
"""

CHURN_BASELINE_SQL = f"""
SELECT {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS overall_churn_rate_pct
FROM subscribers
"""

CHURN_BY_CONTRACT_SQL = f"""
SELECT contract_type, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE churn)::BIGINT AS churned,
       {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS churn_rate_pct,
       {_avg2("sum(monthly_charges)", "count(*)")} AS avg_monthly_charges
FROM subscribers GROUP BY contract_type ORDER BY churn_rate_pct DESC
"""

TENURE_BAND_SQL = """CASE WHEN tenure_months <= 3 THEN '0–3 months' WHEN tenure_months <= 6 THEN '4–6 months'
     WHEN tenure_months <= 12 THEN '7–12 months' WHEN tenure_months <= 24 THEN '13–24 months'
     ELSE '24+ months' END"""

CHURN_BY_TENURE_SQL = f"""
SELECT tenure_band, customers, churn_rate_pct, avg_monthly_charges FROM (
  SELECT {TENURE_BAND_SQL} AS tenure_band, count(*)::BIGINT AS customers,
         {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS churn_rate_pct,
         {_avg2("sum(monthly_charges)", "count(*)")} AS avg_monthly_charges,
         min(tenure_months) AS m
  FROM subscribers GROUP BY 1) ORDER BY m
"""

MONTHLY_CHURN_REVENUE_SQL = """
SELECT churn_month, churned_customers, annual_revenue_lost,
       CAST(sum(annual_revenue_lost) OVER (ORDER BY churn_month ASC NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue_lost
FROM (SELECT CAST(date_trunc('month', churn_date) AS DATE) AS churn_month,
             count(*)::BIGINT AS churned_customers,
             CAST(12 * sum(monthly_charges) AS DECIMAL(20,2)) AS annual_revenue_lost
      FROM subscribers WHERE churn GROUP BY 1)
ORDER BY churn_month ASC NULLS LAST
"""

COHORT_SIZES_SQL = """
SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month,
       count(DISTINCT customer_id)::BIGINT AS cohort_size
FROM subscribers GROUP BY 1 ORDER BY 1
"""

_COHORT_CELLS = f"""
WITH members AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
                 FROM subscribers),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id)::BIGINT AS cohort_size FROM members GROUP BY 1),
cells AS (
  SELECT m.cohort_month,
         CAST(12 * (year(u.event_month) - year(m.cohort_month))
              + (month(u.event_month) - month(m.cohort_month)) AS INTEGER) AS month_number,
         count(DISTINCT u.customer_id)::BIGINT AS active_customers
  FROM usage_events u JOIN members m USING (customer_id) GROUP BY 1, 2),
retention AS (
  SELECT c.cohort_month, s.cohort_size, c.month_number, c.active_customers,
         {_pct("c.active_customers", "s.cohort_size", 1, 5)} AS retention_rate
  FROM cells c JOIN sizes s USING (cohort_month))
"""

COHORT_RETENTION_SQL = _COHORT_CELLS + """
SELECT * FROM retention ORDER BY cohort_month, month_number
"""

COHORT_MATRIX_SQL = _COHORT_CELLS + "SELECT s.cohort_month, s.cohort_size, " + ", ".join(
    f"max(r.retention_rate) FILTER (WHERE r.month_number = {m}) AS m{m}" for m in range(13)
) + """
FROM sizes s LEFT JOIN retention r USING (cohort_month)
GROUP BY s.cohort_month, s.cohort_size ORDER BY s.cohort_month
"""

_AT_RISK_ROWS = """
WITH pts AS (
  SELECT customer_id,
         coalesce(sum(support_tickets) FILTER (WHERE event_month >= DATE '2024-07-01' - INTERVAL 3 MONTH), 0) AS t,
         count(*) FILTER (WHERE payment_late AND event_month >= DATE '2024-07-01' - INTERVAL 6 MONTH) AS l
  FROM usage_events GROUP BY customer_id)
SELECT s.customer_id, s.contract_type, s.tenure_months, s.monthly_charges,
       CAST(round(12 * s.monthly_charges, 0) AS DECIMAL(11,0)) AS annual_value,
       CAST(CASE s.contract_type WHEN 'Month-to-month' THEN 40 WHEN 'One year' THEN 15 WHEN 'Two year' THEN 5 END
            + CASE WHEN s.tenure_months <= 3 THEN 25 WHEN s.tenure_months <= 6 THEN 20
                   WHEN s.tenure_months <= 12 THEN 10 ELSE 0 END
            + CASE WHEN s.internet_service = 'Fiber optic' AND s.tech_support IN ('No', 'No internet service')
                   THEN 20 ELSE 0 END
            + 3 * coalesce(p.t, 0) + 5 * coalesce(p.l, 0) AS INTEGER) AS risk_score,
       CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM subscribers s LEFT JOIN pts p USING (customer_id)
WHERE NOT s.churn
"""

AT_RISK_CUSTOMERS_SQL = _AT_RISK_ROWS + "ORDER BY risk_score DESC NULLS FIRST, annual_value DESC, customer_id\n"

OUTREACH_PRIORITY_SQL = f"""
WITH risk AS ({_AT_RISK_ROWS})
SELECT CAST(row_number() OVER (ORDER BY priority DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, risk_score, risk_tier, annual_value, priority
FROM (SELECT customer_id, risk_score, risk_tier, annual_value,
             CAST(risk_score * annual_value AS DECIMAL(20,0)) AS priority
      FROM risk WHERE risk_score IS NOT NULL)
ORDER BY priority DESC, customer_id LIMIT 100
"""


def _lift_sql(label: str, column: str) -> str:
    return f"""
WITH tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn) AS c FROM subscribers)
SELECT '{label}' AS feature, CAST({column} AS VARCHAR) AS segment, count(*)::BIGINT AS customers,
       {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS churn_rate_pct,
       {_lift("count(*) FILTER (WHERE churn)", "count(*)", "any_value(tot.n)", "any_value(tot.c)")} AS churn_lift
FROM subscribers, tot GROUP BY {column} ORDER BY churn_rate_pct DESC
"""


LIFT_BY_CONTRACT_SQL = _lift_sql("Contract Type", "contract_type")
LIFT_BY_INTERNET_SQL = _lift_sql("Internet Service", "internet_service")
LIFT_BY_PAYMENT_SQL = _lift_sql("Payment Method", "payment_method")
LIFT_BY_TECH_SUPPORT_SQL = _lift_sql("Tech Support", "tech_support")

LIFT_INTERNET_TECH_SUPPORT_SQL = f"""
WITH tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn) AS c FROM subscribers)
SELECT internet_service, tech_support, count(*)::BIGINT AS customers,
       {_pct("count(*) FILTER (WHERE churn)", "count(*)")} AS churn_rate_pct,
       {_lift("count(*) FILTER (WHERE churn)", "count(*)", "any_value(tot.n)", "any_value(tot.c)")} AS churn_lift
FROM subscribers, tot GROUP BY internet_service, tech_support ORDER BY churn_rate_pct DESC
"""

_STACKED = """
stacked AS (
  SELECT 'Contract Type' AS feature, contract_type AS segment, count(*) AS customers,
         count(*) FILTER (WHERE churn) AS churned FROM subscribers GROUP BY 2
  UNION ALL SELECT 'Internet Service', internet_service, count(*), count(*) FILTER (WHERE churn)
         FROM subscribers GROUP BY 2
  UNION ALL SELECT 'Payment Method', payment_method, count(*), count(*) FILTER (WHERE churn)
         FROM subscribers GROUP BY 2
  UNION ALL SELECT 'Tech Support', tech_support, count(*), count(*) FILTER (WHERE churn)
         FROM subscribers GROUP BY 2)
"""

STACKED_FEATURE_RATES_SQL = "WITH " + _STACKED + """
SELECT feature, segment, customers::BIGINT AS customers,
       CAST(CAST(churned AS DECIMAL(20,0)) / customers AS DECIMAL(20,10)) AS churn_rate
FROM stacked
"""

TOP_CHURN_DRIVERS_SQL = "WITH " + _STACKED + f""",
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn) AS c FROM subscribers),
kept AS (SELECT s.*, tot.n, tot.c FROM stacked s, tot WHERE customers >= 50)
SELECT feature, segment, customers::BIGINT AS customers,
       {_pct("churned", "customers")} AS churn_rate_pct,
       {_lift("churned", "customers", "n", "c")} AS churn_lift,
       CAST(rank() OVER (ORDER BY churned::DOUBLE / customers DESC) AS INTEGER) AS churn_risk_rank
FROM kept
ORDER BY churn_rate_pct DESC, churn_risk_rank, feature, segment NULLS FIRST
LIMIT 15
"""

PRE_CHURN_USAGE_SIGNALS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT u.*, CAST(date_trunc('month', event_month) AS DATE) AS usage_month,
           row_number() OVER (PARTITION BY customer_id, date_trunc('month', event_month)
                              ORDER BY loaded_at DESC, event_id DESC) AS rn
    FROM usage_events u) WHERE rn = 1),
lab AS (
  SELECT c.customer_id, c.calls_made, c.data_gb_used, c.support_tickets, c.payment_late,
         CASE WHEN s.churn THEN 'churned' ELSE 'active' END AS churn_group,
         CASE WHEN s.churn THEN CAST(12 * (year(s.churn_date) - year(c.usage_month))
              + (month(s.churn_date) - month(c.usage_month)) AS INTEGER) END AS months_before
  FROM cur c JOIN subscribers s USING (customer_id)
  WHERE NOT s.churn OR s.churn_date IS NOT NULL)
SELECT churn_group, months_before, count(DISTINCT customer_id)::BIGINT AS subscribers,
       avg(calls_made)::DOUBLE AS avg_calls, avg(data_gb_used::DOUBLE) AS avg_data_gb,
       avg(support_tickets)::DOUBLE AS avg_tickets,
       avg(CASE WHEN payment_late THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM lab WHERE churn_group = 'active' OR months_before BETWEEN 0 AND 12
GROUP BY 1, 2
"""

SUPPORT_TICKET_SUMMARY_SQL = """
SELECT lower(trim(category)) AS category, count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE lower(trim(resolution)) = 'resolved')::BIGINT AS resolved,
       count(*) FILTER (WHERE lower(trim(resolution)) = 'unresolved')::BIGINT AS unresolved,
       count(*) FILTER (WHERE lower(trim(resolution)) = 'escalated')::BIGINT AS escalated,
       count(*) FILTER (WHERE closed_date IS NULL)::BIGINT AS open_tickets,
       avg(closed_date - opened_date) FILTER (WHERE closed_date >= opened_date)::DOUBLE AS avg_days_to_close,
       avg(satisfaction_score) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5)::DOUBLE AS avg_satisfaction
FROM support_tickets GROUP BY 1
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH members AS (SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month,
                        max(monthly_charges) AS charges
                 FROM subscribers GROUP BY 1, 2),
active AS (SELECT DISTINCT u.customer_id, m.cohort_month,
                  CAST(12 * (year(u.event_month) - year(m.cohort_month))
                       + (month(u.event_month) - month(m.cohort_month)) AS INTEGER) AS month_number
           FROM usage_events u JOIN members m USING (customer_id)),
cells AS (SELECT a.cohort_month, a.month_number, sum(m.charges) AS retained
          FROM active a JOIN members m USING (customer_id, cohort_month) GROUP BY 1, 2),
totals AS (SELECT cohort_month, sum(charges) AS total FROM members GROUP BY 1)
SELECT c.cohort_month, CAST(t.total AS DECIMAL(20,2)) AS cohort_charges, c.month_number,
       CAST(c.retained AS DECIMAL(20,2)) AS retained_charges,
       CASE WHEN t.total > 0 THEN CAST(CAST((2000 * CAST(c.retained * 100 AS HUGEINT) + CAST(t.total * 100 AS HUGEINT))
            // (2 * CAST(t.total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) END AS revenue_retention
FROM cells c JOIN totals t USING (cohort_month)
ORDER BY c.cohort_month, c.month_number
"""

COHORT_SURVIVAL_CURVE_SQL = """
WITH lives AS (
  SELECT date_trunc('month', join_date)::DATE AS cohort_month,
         CASE WHEN NOT churn THEN NULL
              WHEN churn_date >= join_date
              THEN date_diff('month', date_trunc('month', join_date), date_trunc('month', churn_date))
              ELSE greatest(tenure_months, 0) END AS life
  FROM subscribers),
months AS (
  SELECT cohort_month, unnest(range(0, date_diff('month', cohort_month, DATE '2024-07-01'))) AS t
  FROM (SELECT DISTINCT cohort_month FROM lives)),
counted AS (
  SELECT cohort_month, t::INTEGER AS tenure_month, count(*) AS cohort_size, count(*) FILTER (life = t) AS churned,
         count(*) FILTER (life IS NULL OR life > t) AS survivors
  FROM months JOIN lives USING (cohort_month) GROUP BY ALL)
SELECT *, ((2000 * survivors + cohort_size) // (2 * cohort_size) / 10)::DECIMAL(5,1) AS survival_pct FROM counted
"""

QUARTERLY_CHURN_RATES_SQL = """
WITH lives AS (
  SELECT join_date, CASE WHEN NOT churn THEN NULL WHEN churn_date >= join_date THEN churn_date
                         ELSE (join_date + to_months(greatest(tenure_months, 0)))::DATE END AS ended
  FROM subscribers),
quarters AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(join_date)), TIMESTAMP '2024-04-01', INTERVAL 3 MONTH))::DATE AS q
  FROM lives),
counted AS (
  SELECT q AS quarter_start, count(*) FILTER (join_date < q AND (ended IS NULL OR ended >= q)) AS customers_at_start,
         count(*) FILTER (join_date < q AND ended >= q AND ended < q + INTERVAL 3 MONTH) AS churned
  FROM quarters, lives GROUP BY q)
SELECT *, CASE WHEN customers_at_start > 0 THEN
  ((20000 * churned + customers_at_start) // (2 * customers_at_start) / 100)::DECIMAL(5,2) END AS churn_rate_pct
FROM counted
"""

# Every subscriber in every quarter, scored with the usage reports loaded before it.
RISK_SCORE_BACKTEST_SQL = f"""
WITH lives AS (
  SELECT *, CASE WHEN NOT churn THEN NULL WHEN churn_date >= join_date THEN churn_date
                 ELSE (join_date + to_months(greatest(tenure_months, 0)))::DATE END AS ended
  FROM subscribers),
quarters AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(join_date)), TIMESTAMP '2024-04-01', INTERVAL 3 MONTH))::DATE AS q
  FROM lives),
at_start AS (
  SELECT q, l.*, datediff('month', join_date, q) AS months FROM quarters, lives l
  WHERE join_date < q AND (ended IS NULL OR ended >= q)),
usage AS (
  SELECT q, customer_id,
         3 * coalesce(sum(support_tickets) FILTER (event_month >= q - INTERVAL 3 MONTH), 0)
         + 5 * count(*) FILTER (payment_late AND event_month >= q - INTERVAL 6 MONTH) AS points
  FROM quarters, usage_events WHERE loaded_at < q GROUP BY ALL),
scored AS (
  SELECT q, ended, CASE contract_type WHEN 'Month-to-month' THEN 40 WHEN 'One year' THEN 15 WHEN 'Two year' THEN 5 END
         + CASE WHEN months <= 3 THEN 25 WHEN months <= 6 THEN 20 WHEN months <= 12 THEN 10 ELSE 0 END
         + CASE WHEN internet_service = 'Fiber optic' AND tech_support IN ('No', 'No internet service') THEN 20 ELSE 0 END
         + coalesce(points, 0) AS score
  FROM at_start LEFT JOIN usage USING (q, customer_id)),
tiers AS (
  SELECT q, CASE WHEN score >= 70 THEN 'High' WHEN score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
         count(*) AS customers, count(*) FILTER (ended < q + INTERVAL 3 MONTH) AS churned
  FROM scored GROUP BY ALL),
totals AS (SELECT q, sum(customers) AS n, sum(churned) AS c FROM tiers GROUP BY q)
SELECT q AS quarter_start, risk_tier, customers, churned, {_pct("churned", "customers")} AS churn_rate_pct,
       {_lift("churned", "customers", "n", "c")} AS churn_lift
FROM tiers JOIN totals USING (q)
"""
