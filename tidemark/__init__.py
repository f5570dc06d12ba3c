"""tidemark: Spark-native analytics for customer churn, retail sales and station climate records.

Every operator takes and returns Spark DataFrames. The heavy work (scans, joins,
aggregations, windows) runs as Spark jobs; per-series model fitting runs in
Arrow-batched pandas functions over groups whose size is bounded by the calendar.
"""

__version__ = "0.1.0"
