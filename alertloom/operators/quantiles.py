"""Exact quantiles per group. Spark's `percentile` would hold each group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.timeline import Timeline, running_sum, total


def compute_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: str, *measures: str
) -> DataFrame:
    """Compute the cumulative distribution of a numeric expression within each group.

    Returns one row per group and distinct `value`, with its `frequency`, the cumulative count
    `at_or_below` and the group's `population`. Aggregate it by `keys` with the functions below.

    Null also gets a row, but is excluded from the population. Together with `measures`, which are
    additional SQL aggregates, this lets a report count all its rows in the same pass.
    """
    counts = df.groupBy(*keys, F.expr(f"{value} AS value")).agg(
        *exprs("count(*) AS frequency", *measures)
    )
    weight = "IF(value IS NULL, 0, frequency)"
    return (
        Timeline.of(counts, keys, ["value"])
        .scan(at_or_below=running_sum(weight), population=total(weight))
        .rows
    )


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` of the population at or below it."""
    return F.expr(
        f"min(value) FILTER (WHERE at_or_below * 100 >= population * {percent})"
    )


def midpoint_median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.expr("min(value) FILTER (WHERE at_or_below * 2 > population)")
    return (percentile(50) + upper_median) / 2
