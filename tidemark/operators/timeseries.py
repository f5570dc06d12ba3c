"""Operators over keyed, dated series: gap filling, seasonal medians and extremes.

Every window is partitioned by the series keys (a station, a store), so the
work spreads over series; within a series the rows are one per period, which
bounds a partition by the calendar rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate_by_time(df: DataFrame, keys: Sequence[str], date: str, column: str) -> Column:
    """A column filling gaps in ``column`` linearly in elapsed days between observations.

    Before the first observation the first value is used, after the last the
    last value; with no observation in the series the result stays null. The
    next observation is found with a running frame over descending dates rather
    than a frame reaching to the end of the partition, so each row costs O(1).
    """
    observed = F.when(F.col(column).isNotNull(), F.struct(F.col(date).alias("d"), F.col(column).alias("v")))
    back = Window.partitionBy(*keys).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(observed, ignorenulls=True).over(back)
    nxt = F.last(observed, ignorenulls=True).over(ahead)
    span = F.datediff(nxt["d"], prev["d"])
    between = prev["v"] + (nxt["v"] - prev["v"]) * F.datediff(F.col(date), prev["d"]) / span
    return F.coalesce(F.col(column), F.when(prev.isNotNull() & nxt.isNotNull() & (span > 0), between),
                      prev["v"], nxt["v"])


def fill_with_group_median(df: DataFrame, group: Sequence[str], column: str) -> Column:
    """A column filling nulls in ``column`` with the exact median of its group (null if none).

    The median is an exact percentile over the group's observed values; groups
    here are (series, calendar month), holding one value per year.
    """
    median = F.median(column).over(Window.partitionBy(*group))
    return F.coalesce(F.col(column), median)


def extreme_rows(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, str, str]],
                 at: str) -> DataFrame:
    """Per key and spec, the value and position of an extreme; the earliest position wins ties.

    ``specs`` holds (name, value column, 'min' or 'max'). Each extreme is a
    ``min`` over a struct (value, position), with the value negated for maxima
    and nulls left out, so ties go to the smallest position without a sort.
    """
    aggs = []
    for i, (_, column, kind) in enumerate(specs):
        v = F.col(column).cast("double")
        ordered = (-v) if kind == "max" else v
        aggs.append(F.min(F.when(v.isNotNull() & ~F.isnan(v),
                                 F.struct(ordered.alias("o"), F.col(at).alias("at"), v.alias("v"))))
                    .alias(f"_e{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"_e{i}.v").alias("value"), F.col(f"_e{i}.at").alias("at"))
        for i, (name, _, _) in enumerate(specs)
    ])).alias("x")
    return (wide.select(*keys, rows).filter(F.col("x.value").isNotNull())
            .select(*keys, F.col("x.name").alias("name"), F.col("x.value").alias("value"),
                    F.col("x.at").alias("at")))


def minmax_scaled(keys: Sequence[str], column: str) -> Column:
    """``(x - min) / (max - min)`` within the keys; 0 when the range is 0; null where x is null."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min(column).over(w), F.max(column).over(w)
    return F.when(F.col(column).isNotNull(),
                  F.when(hi > lo, (F.col(column) - lo) / (hi - lo)).otherwise(F.lit(0.0)))
