"""Reference SQL (DuckDB dialect) for the churn-table checks, used by the tests as an independent check."""

_SERVICES = ["multiple_lines", "online_security", "online_backup", "device_protection", "tech_support",
             "streaming_tv", "streaming_movies"]


def _count(rule: str) -> str:
    return f"count(*) FILTER (WHERE coalesce({rule}, false))::BIGINT"


_SUB_RULES = [
    ("gender_not_null", "gender IS NULL"),
    ("gender_in_list", "gender NOT IN ('Male', 'Female', 'Other')"),
    ("tenure_non_negative", "tenure_months < 0"),
    ("charges_non_negative", "monthly_charges < 0"),
    ("internet_in_list", "internet_service NOT IN ('DSL', 'Fiber optic', 'None')"),
    ("contract_in_list", "contract_type NOT IN ('Month-to-month', 'One year', 'Two year')"),
    ("gender_length_10", "length(gender) > 10"),
    ("service_length_30", " OR ".join(f"coalesce(length({c}) > 30, false)" for c in _SERVICES)),
    ("internet_length_20", "length(internet_service) > 20"),
    ("contract_length_20", "length(contract_type) > 20"),
    ("payment_length_40", "length(payment_method) > 40"),
]
_USAGE_RULES = [("customer_not_null", "customer_id IS NULL"), ("event_month_not_null", "event_month IS NULL")]
_TICKET_RULES = [
    ("opened_not_null", "opened_date IS NULL"),
    ("resolution_in_list", "resolution NOT IN ('Resolved', 'Unresolved', 'Escalated')"),
    ("score_1_to_5", "satisfaction_score NOT BETWEEN 1 AND 5"),
    ("category_length_50", "length(category) > 50"),
]


def _violations(table: str, rules) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule, {_count(rule)} AS violations, "
        f"count(*)::BIGINT AS rows_checked FROM {table}" for name, rule in rules)


CHURN_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _violations("subscribers", _SUB_RULES), _violations("usage_events", _USAGE_RULES),
    _violations("support_tickets", _TICKET_RULES)])


def _dups(table: str, key_name: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key_name}' AS key_name, {key} AS key_value, "
            f"count(*)::BIGINT AS occurrences FROM {table} GROUP BY {key} "
            f"HAVING count(*) > 1 OR {key} IS NULL")


CHURN_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dups("subscribers", "customer_id", "CAST(customer_id AS VARCHAR)"),
    _dups("usage_events", "event_id", "CAST(event_id AS VARCHAR)"),
    _dups("support_tickets", "ticket_id", "CAST(ticket_id AS VARCHAR)"),
    _dups("transactions", "transaction_id", "transaction_id"),
    _dups("usage_events", "customer_id|event_month",
          "CAST(customer_id AS VARCHAR) || '|' || strftime(date_trunc('month', event_month), '%Y-%m-%d')"),
])

ORPHAN_CHILD_ROWS_SQL = """
SELECT 'usage_events' AS child_table, CAST(event_id AS VARCHAR) AS child_key,
       CAST(customer_id AS VARCHAR) AS customer_ref
FROM usage_events u WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customer_id = u.customer_id)
UNION ALL
SELECT 'support_tickets', CAST(ticket_id AS VARCHAR), CAST(customer_id AS VARCHAR)
FROM support_tickets t WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customer_id = t.customer_id)
UNION ALL
SELECT 'transactions', transaction_id, customer_id
FROM transactions x WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customer_id = x.customer_id)
"""

USAGE_MONTH_UPSERT_SQL = """
SELECT customer_id, usage_month, event_id, calls_made, data_gb_used, support_tickets, payment_late,
       plan_change, loaded_at
FROM (SELECT *, CAST(date_trunc('month', event_month) AS DATE) AS usage_month,
             row_number() OVER (PARTITION BY customer_id, date_trunc('month', event_month)
                                ORDER BY loaded_at DESC, event_id DESC) AS rn
      FROM usage_events)
WHERE rn = 1
"""

_CATEGORIES = ("gender senior_citizen partner dependents phone_service multiple_lines internet_service online_security "
               "online_backup device_protection tech_support streaming_tv streaming_movies contract_type "
               "paperless_billing payment_method churn").split()

DESCRIBE_CATEGORICAL_COLUMNS_SQL = "\nUNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique,
       (SELECT {c}::VARCHAR FROM subscribers WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c}::VARCHAR LIMIT 1) AS top,
       (SELECT count(*) FROM subscribers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1) AS freq
FROM subscribers""" for c in _CATEGORIES)
