"""Subscriber churn analytics.

Headline churn figures, rates per segment and their lift over the overall rate,
tenure bands, monthly revenue lost, join-month cohorts and their retention, a
rule-based risk score for active subscribers, and usage signals before churn.

Every rate is computed from integer counts as an exact decimal and rounded half
up (see :func:`tidemark.functions.columns.round_div`). Segment values are kept
exactly as stored: case, white space and nulls all form their own segments.

Scale notes: each job is one scan with map-side partial aggregation; the
overall rate beside every segment comes from one small aggregate job and is
applied as a literal, so no cross join is planned. Usage facts are pre-aggregated per customer before they
meet the subscriber table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    month_start, months_between_starts, rate_pct, round_div, tenure_band,
)
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

# Feature labels and the subscriber columns they segment by.
DRIVER_FEATURES = (
    ("Contract Type", "contract_type"),
    ("Internet Service", "internet_service"),
    ("Payment Method", "payment_method"),
    ("Tech Support", "tech_support"),
)

# Risk points: contract type, tenure thresholds and the fibre-without-support rule.
CONTRACT_POINTS = {"Month-to-month": 40, "One year": 15, "Two year": 5}
TENURE_POINTS = ((3, 25), (6, 20), (12, 10))
FIBER_NO_SUPPORT_POINTS = 20
TICKET_POINTS, TICKET_MONTHS = 3, 3
LATE_POINTS, LATE_MONTHS = 5, 6
HIGH_RISK, MEDIUM_RISK = 70, 40

DEFAULT_AS_OF = _dt.date(2024, 7, 1)


# --------------------------------------------------------------------------- overview

def _overall_counts(subs: DataFrame):
    """The row count and churned count of all subscribers, from one small aggregate job, as literals."""
    counts = subs.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn")).alias("c")).first()
    return F.lit(counts["n"]).cast("long"), F.lit(counts["c"]).cast("long")


def churn_overview_of(subs: DataFrame) -> DataFrame:
    """One row: subscribers, churned, churn rate and 12 x monthly charges lost to churn."""
    agg = subs.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("churn")).alias("churned"),
        F.sum(F.when(F.col("churn"), F.col("monthly_charges"))).alias("_lost"),
    )
    return agg.select(
        "total_customers", "churned",
        rate_pct("churned", "total_customers").alias("churn_rate_pct"),
        F.round(F.col("_lost") * 12, 0).cast("decimal(20,0)").alias("annual_revenue_lost"),
    )


def churn_rate_baseline(subs: DataFrame) -> DataFrame:
    """The overall churn rate, the baseline that lifts are measured against."""
    agg = subs.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn")).alias("c"))
    return agg.select(rate_pct("c", "n").alias("overall_churn_rate_pct"))


def churn_by_contract_of(subs: DataFrame) -> DataFrame:
    """Customers, churned, churn rate and mean monthly charge per contract type, highest rate first."""
    agg = subs.groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn")).alias("churned"),
        F.sum("monthly_charges").alias("_sum"),
    )
    return agg.select(
        "contract_type", "customers", "churned",
        rate_pct("churned", "customers").alias("churn_rate_pct"),
        round_div("_sum", "customers", 2, 10).alias("avg_monthly_charges"),
    ).orderBy(F.col("churn_rate_pct").desc(), F.col("contract_type").asc_nulls_last())


def churn_by_tenure_of(subs: DataFrame) -> DataFrame:
    """Customers, churn rate and mean monthly charge per tenure band, shortest band first."""
    agg = subs.groupBy(tenure_band("tenure_months").alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn")).alias("_churned"),
        F.sum("monthly_charges").alias("_sum"),
        F.min("tenure_months").alias("_min_tenure"),
    )
    return agg.orderBy("_min_tenure").select(
        "tenure_band", "customers",
        rate_pct("_churned", "customers").alias("churn_rate_pct"),
        round_div("_sum", "customers", 2, 10).alias("avg_monthly_charges"),
    )


def monthly_churn_revenue_of(subs: DataFrame) -> DataFrame:
    """Churned subscribers and yearly revenue lost per churn month, with a running total.

    The running total is a window over the monthly rows, whose number is bounded
    by the calendar, not by the subscriber count.
    """
    monthly = (subs.filter(F.col("churn"))
               .groupBy(month_start("churn_date").alias("churn_month"))
               .agg(F.count(F.lit(1)).alias("churned_customers"),
                    (F.sum("monthly_charges") * 12).cast("decimal(20,2)").alias("annual_revenue_lost")))
    running = Window.orderBy(F.col("churn_month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (monthly
            .withColumn("cumulative_revenue_lost",
                        F.sum("annual_revenue_lost").over(running).cast("decimal(22,2)"))
            .orderBy(F.col("churn_month").asc_nulls_last()))


# --------------------------------------------------------------------------- drivers

def _stacked_counts(subs: DataFrame, features=DRIVER_FEATURES) -> DataFrame:
    """Segment counts for several features in one scan.

    Each subscriber row is expanded into one (feature, segment) pair per feature
    inside the scan stage; partial aggregation collapses the pairs before the
    shuffle, so the expansion never reaches the network.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(label).alias("feature"), F.col(column).cast("string").alias("segment"))
        for label, column in features
    ])).alias("p")
    return (subs.select(pairs, F.col("churn"))
            .select("p.feature", "p.segment", "churn")
            .groupBy("feature", "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn")).alias("churned")))


def _exact_rate(churned: str, customers: str):
    return F.col(churned).cast("decimal(20,0)") / F.col(customers).cast("decimal(20,0)")


def _lift(churned, customers, total, total_churned):
    num = F.col(churned).cast("decimal(20,0)") * total.cast("decimal(20,0)")
    den = F.col(customers).cast("decimal(20,0)") * total_churned.cast("decimal(20,0)")
    return round_div(num, den, 2, 10)


def stacked_feature_rates_of(subs: DataFrame, features=DRIVER_FEATURES) -> DataFrame:
    """Customers and exact churn rate per value of each driver feature, in one long table."""
    counts = _stacked_counts(subs, features)
    return counts.select(
        "feature", "segment", "customers",
        _exact_rate("churned", "customers").cast("decimal(20,10)").alias("churn_rate"),
    )


def feature_lift(subs: DataFrame, label: str, columns: list[str] | str,
                 feature_column: bool = True) -> DataFrame:
    """Churn rate and lift over the overall rate per distinct value (or value tuple) of columns."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    total, total_churned = _overall_counts(subs)
    agg = subs.groupBy(*cols).agg(F.count(F.lit(1)).alias("customers"),
                                   F.count_if(F.col("churn")).alias("churned"))
    keys = ([F.lit(label).alias("feature"), F.col(cols[0]).cast("string").alias("segment")]
            if feature_column else [F.col(c) for c in cols])
    return agg.select(
        *keys, "customers",
        rate_pct("churned", "customers").alias("churn_rate_pct"),
        _lift("churned", "customers", total, total_churned).alias("churn_lift"),
    ).orderBy(F.col("churn_rate_pct").desc(), *[F.col(c).asc_nulls_first() for c in
                                                  (["segment"] if feature_column else cols)])


def top_churn_drivers_of(subs: DataFrame, features=DRIVER_FEATURES, min_customers: int = 50,
                         k: int = 15) -> DataFrame:
    """Highest-churn segments among those with at least ``min_customers`` subscribers.

    The lift baseline counts every subscriber, small segments included. The rank
    window runs over the segment rows, whose number is bounded by the distinct
    labels of the features, not by the subscriber count.
    """
    total, total_churned = _overall_counts(subs)
    kept = _stacked_counts(subs, features).filter(F.col("customers") >= min_customers)
    exact = _exact_rate("churned", "customers")
    ranked = kept.select(
        "feature", "segment", "customers",
        rate_pct("churned", "customers").alias("churn_rate_pct"),
        _lift("churned", "customers", total, total_churned).alias("churn_lift"),
        F.rank().over(Window.orderBy(exact.desc())).alias("churn_risk_rank"),
    )
    order = [F.col("churn_rate_pct").desc(), F.col("churn_risk_rank").asc(),
             F.col("feature").asc(), F.col("segment").asc_nulls_first()]
    return ranked.orderBy(*order).limit(k)


# --------------------------------------------------------------------------- cohorts

def cohort_sizes_of(subs: DataFrame) -> DataFrame:
    """Distinct subscribers per join month."""
    return (subs.groupBy(month_start("join_date").alias("cohort_month"))
            .agg(F.countDistinct("customer_id").alias("cohort_size"))
            .orderBy("cohort_month"))


def cohort_activity(subs: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct (cohort_month, month_number, customer_id) with at least one matched usage row.

    Usage is first reduced to distinct customer-months, so repeated or corrected
    reports never reach the join.
    """
    active_months = (usage.select("customer_id", month_start("event_month").alias("usage_month"))
                     .distinct())
    members = subs.select("customer_id", month_start("join_date").alias("cohort_month")).distinct()
    # (customer, usage month) and (customer, cohort) are both distinct, so the joined
    # (cohort, month number, customer) rows are distinct without another shuffle.
    return (active_months.join(members, "customer_id", "inner")
            .select("cohort_month",
                    months_between_starts("cohort_month", "usage_month").cast("int").alias("month_number"),
                    "customer_id"))


def cohort_retention_of(subs: DataFrame, usage: DataFrame) -> DataFrame:
    """Active share of each join-month cohort in each later month, one row per cell with usage."""
    active = (cohort_activity(subs, usage)
              .groupBy("cohort_month", "month_number")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohort_sizes_of(subs)
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "cohort_size", "month_number", "active_customers",
                    rate_pct("active_customers", "cohort_size", 1, 5).alias("retention_rate"))
            .orderBy("cohort_month", "month_number"))


def cohort_matrix_of(subs: DataFrame, usage: DataFrame, months: int = 12) -> DataFrame:
    """Retention as a wide table, one column per month number 0..months."""
    retention = cohort_retention_of(subs, usage).filter(F.col("month_number").between(0, months))
    wide = (retention.groupBy("cohort_month")
            .pivot("month_number", list(range(months + 1)))
            .agg(F.first("retention_rate")))
    sizes = cohort_sizes_of(subs)
    out = sizes.join(wide, "cohort_month", "left")
    return out.select("cohort_month", "cohort_size",
                      *[F.col(str(m)).cast("decimal(5,1)").alias(f"m{m}") for m in range(months + 1)]
                      ).orderBy("cohort_month")


def cohort_survival_of(subs: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each join-month cohort not yet churned at each tenure month that ended before ``as_of``.

    A churned subscriber's lifetime runs to the month of the churn date, or over the
    stored tenure where that date is missing or precedes the join date.
    """
    dated = F.col("churn_date") >= F.col("join_date")
    lifetime = F.when(F.col("churn"), F.when(dated, months_between_starts("join_date", "churn_date"))
                      .otherwise(F.greatest("tenure_months", F.lit(0))))
    cells = subs.groupBy(month_start("join_date").alias("cohort_month"), lifetime.cast("int").alias("lifetime")).agg(
        F.count(F.lit(1)).alias("n"))
    cohorts = cells.groupBy("cohort_month").agg(
        F.sum("n").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.when(F.col("lifetime").isNotNull(), F.struct("lifetime", "n")))).alias("ends"))
    last = months_between_starts("cohort_month", F.lit(as_of)) - 1
    months = cohorts.filter(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("tenure_month"))
    so_far = Window.partitionBy("cohort_month").orderBy("tenure_month")
    return (months.withColumn("churned", F.coalesce(F.try_element_at("ends", "tenure_month"), F.lit(0).cast("long")))
            .withColumn("survivors", F.col("cohort_size") - F.sum("churned").over(so_far))
            .select("cohort_month", "tenure_month", "cohort_size", "churned", "survivors",
                    rate_pct("survivors", "cohort_size", 1, 5).alias("survival_pct")))


def service_end() -> F.Column:
    """The day a churned subscriber's service ended, null for others.

    A churn date that is missing or before the join date gives way to the join date plus the tenure.
    """
    return F.when(F.col("churn"), F.when(F.col("churn_date") >= F.col("join_date"), F.col("churn_date")).otherwise(
        F.add_months("join_date", F.greatest("tenure_months", F.lit(0)))))


def quarterly_churn_of(subs: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of the subscribers active at each quarter's start who left within it, for quarters over by ``as_of``.

    Subscribers are first counted per pair of join and end quarter, so what is spread
    over the quarters is bounded by the calendar.
    """
    cells = subs.groupBy(F.trunc("join_date", "quarter").alias("joined"),
                         F.trunc(service_end(), "quarter").alias("ended")).agg(F.count(F.lit(1)).alias("n"))
    last = F.add_months(F.trunc(F.lit(as_of), "quarter"), -3)

    def spread(rows: DataFrame, first, to, n, churned) -> DataFrame:
        quarters = F.when(first <= to, F.sequence(first, to, F.expr("INTERVAL 3 MONTHS")))
        return rows.select("*", F.explode(quarters).alias("quarter_start")).select(
            "quarter_start", n.cast("long").alias("n"), churned.cast("long").alias("churned"))

    active = spread(cells, F.add_months("joined", 3), F.least("ended", last), F.col("n"),
                    F.when(F.col("ended") == F.col("quarter_start"), F.col("n")).otherwise(0))
    every = spread(cells.agg(F.min("joined").alias("joined")), F.col("joined"), last, F.lit(0), F.lit(0))
    return (active.union(every).groupBy("quarter_start")
            .agg(F.sum("n").alias("customers_at_start"), F.sum("churned").alias("churned"))
            .select("*", rate_pct("churned", "customers_at_start").alias("churn_rate_pct")))


def cohort_revenue_retention_of(subs: DataFrame, usage: DataFrame) -> DataFrame:
    """Share of each join-month cohort's monthly charges held by members with usage in each later month.

    cohort_charges sums the current monthly charges of the cohort's distinct
    subscribers; retained_charges sums them over members with any usage report
    in the month; revenue_retention is 100 x retained / cohort charges, rounded
    half up to 1 place (null when the cohort's charges are not positive).
    """
    members = subs.groupBy("customer_id", month_start("join_date").alias("cohort_month")).agg(
        F.max("monthly_charges").alias("charges"))
    cells = (cohort_activity(subs, usage)
             .join(members, ["customer_id", "cohort_month"], "inner")
             .groupBy("cohort_month", "month_number")
             .agg(F.sum("charges").alias("retained_charges")))
    totals = members.groupBy("cohort_month").agg(F.sum("charges").alias("cohort_charges"))
    rate = F.when(F.col("cohort_charges") > 0,
                  round_div(F.col("retained_charges") * 100, F.col("cohort_charges"), 1, 5))
    return (cells.join(totals, "cohort_month", "inner")
            .select("cohort_month", F.col("cohort_charges").cast("decimal(20,2)").alias("cohort_charges"),
                    "month_number", F.col("retained_charges").cast("decimal(20,2)").alias("retained_charges"),
                    rate.alias("revenue_retention"))
            .orderBy("cohort_month", "month_number"))


# --------------------------------------------------------------------------- risk

def profile_points() -> F.Column:
    """Risk points of a subscriber's contract, tenure and service; null for an unknown contract."""
    contract = F.col("contract_type")
    contract_points = None
    for label, points in CONTRACT_POINTS.items():
        contract_points = (F.when(contract == label, F.lit(points)) if contract_points is None
                           else contract_points.when(contract == label, F.lit(points)))
    tenure = F.col("tenure_months")
    tenure_points = None
    for bound, points in TENURE_POINTS:
        tenure_points = (F.when(tenure <= bound, F.lit(points)) if tenure_points is None
                         else tenure_points.when(tenure <= bound, F.lit(points)))
    tenure_points = tenure_points.otherwise(F.lit(0))
    fiber = F.when((F.col("internet_service") == "Fiber optic")
                   & F.col("tech_support").isin("No", "No internet service"),
                   F.lit(FIBER_NO_SUPPORT_POINTS)).otherwise(F.lit(0))
    return contract_points + tenure_points + fiber


def risk_tier(score: str) -> F.Column:
    """The tier of a risk score; a null score is low."""
    return (F.when(F.col(score) >= HIGH_RISK, "High")
            .when(F.col(score) >= MEDIUM_RISK, "Medium").otherwise("Low"))


def usage_risk_points(usage: DataFrame, as_of) -> DataFrame:
    """Per customer: ticket points over the last 3 months and late-payment points over 6.

    Cutoffs are inclusive with no upper bound; the scan keeps only rows from the
    6-month cutoff on (pushed down to the Parquet reader) and aggregates per
    customer with map-side combine.
    """
    as_of_col = F.lit(as_of).cast("date")
    ticket_from = F.add_months(as_of_col, -TICKET_MONTHS)
    late_from = F.add_months(as_of_col, -LATE_MONTHS)
    earliest = F.least(ticket_from, late_from)
    recent = usage.filter(F.col("event_month") >= earliest)
    return recent.groupBy("customer_id").agg(
        F.sum(F.when(F.col("event_month") >= ticket_from, F.col("support_tickets"))).alias("_tickets"),
        F.count_if((F.col("event_month") >= late_from) & F.col("payment_late")).alias("_late"),
    ).select(
        "customer_id",
        (F.coalesce(F.col("_tickets"), F.lit(0)) * TICKET_POINTS
         + F.col("_late") * LATE_POINTS).cast("int").alias("usage_points"),
    )


def at_risk_customers_of(subs: DataFrame, usage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active subscribers with yearly value, risk score and tier, riskiest first (null scores first)."""
    active = subs.filter(~F.col("churn")).select(
        "customer_id", "contract_type", "tenure_months", "internet_service", "tech_support",
        "monthly_charges")
    points = usage_risk_points(usage, as_of)
    scored = active.join(points, "customer_id", "left").select(
        "customer_id", "contract_type", "tenure_months", "monthly_charges",
        F.round(F.col("monthly_charges") * 12, 0).cast("decimal(11,0)").alias("annual_value"),
        (profile_points() + F.coalesce(F.col("usage_points"), F.lit(0))).cast("int").alias("risk_score"),
    )
    return (scored.withColumn("risk_tier", risk_tier("risk_score"))
            .orderBy(F.col("risk_score").desc_nulls_first(), F.col("annual_value").desc(),
                     F.col("customer_id").asc()))


def outreach_priority_of(at_risk: DataFrame, k: int = 100) -> DataFrame:
    """The k scored subscribers with the largest risk score x yearly value.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps k rows),
    and the row numbers are assigned over those k rows only.
    """
    ranked = (at_risk.filter(F.col("risk_score").isNotNull())
              .select("customer_id", "risk_score", "risk_tier", "annual_value",
                      (F.col("risk_score").cast("decimal(9,0)") * F.col("annual_value"))
                      .cast("decimal(20,0)").alias("priority")))
    top = ranked.orderBy(F.col("priority").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("priority").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"),
                      "customer_id", "risk_score", "risk_tier", "annual_value", "priority"
                      ).orderBy("rank_no")


def latest_usage_per_month(usage: DataFrame) -> DataFrame:
    """One usage row per (customer_id, usage_month): latest loaded_at, then largest event_id.

    A ``max`` over a struct whose leading fields are the ordering keys; it is an
    ordinary aggregate with map-side combine, so a hot customer does not skew it.
    """
    value_cols = ["event_id", "calls_made", "data_gb_used", "support_tickets",
                  "payment_late", "plan_change", "loaded_at"]
    latest = F.max(F.struct(F.col("loaded_at").alias("_k1"), F.col("event_id").alias("_k2"),
                            *[F.col(c) for c in value_cols])).alias("r")
    return (usage.groupBy("customer_id", month_start("event_month").alias("usage_month"))
            .agg(latest)
            .select("customer_id", "usage_month", *[F.col(f"r.{c}").alias(c) for c in value_cols]))


def pre_churn_usage_signals_of(subs: DataFrame, usage: DataFrame, months: int = 12) -> DataFrame:
    """Mean usage per months before churn (0-12) for churned subscribers and overall for active ones."""
    current = latest_usage_per_month(usage)
    people = subs.select("customer_id", "churn", month_start("churn_date").alias("churn_month"))
    joined = current.join(people, "customer_id", "inner")
    before = months_between_starts("usage_month", "churn_month")
    labelled = (joined
                .filter(~F.col("churn") | F.col("churn_month").isNotNull())
                .select("customer_id", "calls_made", "data_gb_used", "support_tickets", "payment_late",
                        F.when(F.col("churn"), F.lit("churned")).otherwise(F.lit("active")).alias("churn_group"),
                        F.when(F.col("churn"), before).cast("int").alias("months_before"))
                .filter(~(F.col("churn_group") == "churned") | F.col("months_before").between(0, months)))
    # Two-level aggregation: per subscriber first (spread over subscribers), then per
    # group, so the distinct count needs no duplicated rows and averages are sums over counts.
    per_subscriber = labelled.groupBy("churn_group", "months_before", "customer_id").agg(
        F.sum("calls_made").alias("_calls"), F.count("calls_made").alias("_n_calls"),
        F.sum("data_gb_used").alias("_data"), F.count("data_gb_used").alias("_n_data"),
        F.sum("support_tickets").alias("_tickets"), F.count("support_tickets").alias("_n_tickets"),
        F.count_if(F.col("payment_late")).alias("_late"), F.count("payment_late").alias("_n_late"))

    def mean(total, count):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))

    return (per_subscriber.groupBy("churn_group", "months_before").agg(
        F.count(F.lit(1)).alias("subscribers"),
        mean("_calls", "_n_calls").alias("avg_calls"),
        mean("_data", "_n_data").alias("avg_data_gb"),
        mean("_tickets", "_n_tickets").alias("avg_tickets"),
        mean("_late", "_n_late").alias("late_share"),
    ).orderBy("churn_group", F.col("months_before").asc_nulls_first()))


def support_ticket_summary_of(tickets: DataFrame) -> DataFrame:
    """Ticket counts, resolution mix, mean days to close and mean satisfaction per category."""
    resolution = F.lower(F.trim(F.col("resolution")))
    score = F.col("satisfaction_score")
    days = F.datediff(F.col("closed_date"), F.col("opened_date"))
    return (tickets.groupBy(F.lower(F.trim(F.col("category"))).alias("category")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(resolution == "resolved").alias("resolved"),
        F.count_if(resolution == "unresolved").alias("unresolved"),
        F.count_if(resolution == "escalated").alias("escalated"),
        F.count_if(F.col("closed_date").isNull()).alias("open_tickets"),
        F.avg(F.when(F.col("closed_date") >= F.col("opened_date"), days).cast("double")).alias("avg_days_to_close"),
        F.avg(F.when(score.between(1, 5), score).cast("double")).alias("avg_satisfaction"),
    ).orderBy(F.col("category").asc_nulls_last()))


# --------------------------------------------------------------------------- queries

def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscribers")


def _usage(spark, data_dir):
    return read_table(spark, data_dir, "usage_events")


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn figures over all subscribers."""
    return churn_overview_of(_subs(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and average monthly charge per contract type."""
    return churn_by_contract_of(_subs(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and average monthly charge per tenure band."""
    return churn_by_tenure_of(_subs(spark, data_dir))


def churn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall churn rate."""
    return churn_rate_baseline(_subs(spark, data_dir))


def monthly_churn_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned subscribers and revenue lost per churn month, with a running total."""
    return monthly_churn_revenue_of(_subs(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per join month."""
    return cohort_sizes_of(_subs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each join-month cohort with usage in each later month."""
    return cohort_retention_of(_subs(spark, data_dir), _usage(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention as a wide table, months 0 to 12."""
    return cohort_matrix_of(_subs(spark, data_dir), _usage(spark, data_dir))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each join-month cohort's monthly charges still active in each later month."""
    return cohort_revenue_retention_of(_subs(spark, data_dir), _usage(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      target_dir: str | None = None) -> DataFrame:
    """Risk score, tier and rank of every active subscriber, written as the ranked output table."""
    ranked = at_risk_customers_of(_subs(spark, data_dir), _usage(spark, data_dir), as_of)
    path = (target_dir or work_dir(spark, "at-risk-customers")).rstrip("/") + "/at_risk_customers"
    ranked.write.mode("overwrite").parquet(path)
    return (spark.read.schema(ranked.schema).parquet(path)
            .orderBy(F.col("risk_score").desc_nulls_first(), F.col("annual_value").desc(),
                     F.col("customer_id").asc()))


def lift_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift over the overall rate per contract type."""
    return feature_lift(_subs(spark, data_dir), "Contract Type", "contract_type")


def lift_by_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift over the overall rate per internet service value."""
    return feature_lift(_subs(spark, data_dir), "Internet Service", "internet_service")


def lift_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift over the overall rate per payment method."""
    return feature_lift(_subs(spark, data_dir), "Payment Method", "payment_method")


def lift_by_tech_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift over the overall rate per tech support value."""
    return feature_lift(_subs(spark, data_dir), "Tech Support", "tech_support")


def lift_internet_tech_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per internet service and tech support pair."""
    return feature_lift(_subs(spark, data_dir), "", ["internet_service", "tech_support"],
                        feature_column=False)


def stacked_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment counts and exact churn rates of four features in one long table."""
    return stacked_feature_rates_of(_subs(spark, data_dir))


def top_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen highest-churn segments with at least 50 subscribers, with lift and rank."""
    return top_churn_drivers_of(_subs(spark, data_dir))


def outreach_priority(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The k scored subscribers with the largest risk score x yearly value."""
    return outreach_priority_of(at_risk_customers_of(_subs(spark, data_dir), _usage(spark, data_dir), as_of), k)


def pre_churn_usage_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly usage by months before churn, against active subscribers."""
    return pre_churn_usage_signals_of(_subs(spark, data_dir), _usage(spark, data_dir))


def support_ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts, resolution mix, days to close and satisfaction per category."""
    return support_ticket_summary_of(read_table(spark, data_dir, "support_tickets"))


def cohort_survival_curve(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each join-month cohort not yet churned at each tenure month."""
    return cohort_survival_of(read_table(spark, data_dir, "subscribers"), as_of)


def quarterly_churn_rates(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of subscribers active at each quarter's start who left during it."""
    return quarterly_churn_of(read_table(spark, data_dir, "subscribers"), as_of)
