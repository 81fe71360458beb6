"""Incident workload, backlog and recurrence metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_FIRING, ROUTE_KEY
from alertloom.functions.times import (
    DAY,
    SECOND,
    explode_date_range,
    seconds_between,
    utc_date,
)
from alertloom.operators.graphs import find_roots
from alertloom.operators.lookups import lookup
from alertloom.operators.quantiles import (
    compute_cumulative_distribution,
    midpoint_median,
)
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables


def compute_workloads(
    incidents: DataFrame, alerts: DataFrame, users: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute workload and median time to close per user or group, and for unassigned incidents."""
    assignee_key = ["user_id", "group_id"]
    firing_counts = (
        alerts.where(IS_FIRING).groupBy("incident_id").agg(F.expr("count(*) AS firing"))
    )
    assignments = (
        incidents.where("deleted_at IS NULL")
        .join(firing_counts, "incident_id", "left")
        .selectExpr(
            "assignee_user_id AS user_id",
            "IF(assignee_user_id IS NULL, assignee_group_id, NULL) AS group_id",
            "closed",
            "IF(closed, 0, coalesce(firing, 0)) AS firing",
            "unix_micros(closed_at) - unix_micros(created_at) AS open_for",
        )
    )
    close_time_distribution = compute_cumulative_distribution(
        assignments,
        assignee_key,
        "IF(closed AND open_for >= 0, open_for, NULL)",
        "count_if(NOT closed) AS open",
        "sum(firing) AS firing",
    )
    measures = {
        "incident_count": F.sum("frequency"),
        "open_count": F.sum("open"),
        "firing_alerts": F.sum("firing"),
        "median_close_seconds": midpoint_median() / SECOND,
    }
    assignee_type_expr = """CASE
        WHEN user_id IS NOT NULL THEN 'user'
        WHEN group_id IS NOT NULL THEN 'group'
        ELSE 'none'
    END"""
    return (
        close_time_distribution.groupBy(*assignee_key)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(users, "user_id", "left")
        .join(groups, "group_id", "left")
        .selectExpr(
            f"{assignee_type_expr} AS assignee_type",
            *assignee_key,
            "coalesce(username, group_name) AS assignee_name",
            *measures,
        )
    )


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each user's and group's incident load and how fast they close incidents."""
    tables = Tables(spark, data_dir)
    return compute_workloads(
        tables.incidents, tables.alerts, tables.site_users, tables.site_groups
    )


def compute_recurrences(incidents: DataFrame) -> DataFrame:
    """Compute, per rule, how often and how soon incidents open after their predecessor closes."""
    closed_incidents = incidents.where("closed").selectExpr(
        "incident_id AS closed_id", "closed_at AS prev_closed_at"
    )
    # Without a predecessor, fall back to the incident's own id to avoid skew on null join keys.
    matches_predecessor = F.expr("coalesce(prev_incident_id, incident_id) = closed_id")
    is_recurrence = F.expr("closed_id != incident_id AND prev_closed_at <= created_at")
    return (
        incidents.dropna(subset=ROUTE_KEY)
        .join(closed_incidents, matches_predecessor & is_recurrence, "left")
        .withColumn("gap", seconds_between("prev_closed_at", "created_at"))
        .groupBy(*ROUTE_KEY)
        .agg(
            *exprs(
                "count(*) AS incident_count",
                "count(gap) AS recurrences",
                f"count_if(gap <= {DAY // SECOND}) AS within_a_day",
                "min(gap) AS min_gap_seconds",
                "avg(gap) AS mean_gap_seconds",
            )
        )
    )


def incident_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon closed incidents recur, to find ineffective fixes."""
    return compute_recurrences(Tables(spark, data_dir).incidents)


def compute_daily_backlog(
    incidents: DataFrame, categories: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute daily opened, closed and backlog counts per category from `first` through `last`."""
    # Roll all earlier activity into the day before the period to get the starting backlog.
    baseline_date = first - timedelta(days=1)
    opened_on = F.greatest(utc_date("created_at"), F.lit(baseline_date))
    closed_on = F.when(F.col("closed"), F.greatest(opened_on, utc_date("closed_at")))
    daily_counts = (
        incidents.where("deleted_at IS NULL")
        .select(
            "category_id",
            F.posexplode(F.array(opened_on, closed_on)).alias("closes", "report_date"),
        )
        .groupBy("category_id", "report_date")
        .agg(*exprs("sum(1 - closes) AS opened_count", "sum(closes) AS closed_count"))
    )
    cumulative_window = Window.partitionBy("category_id").orderBy("report_date")
    return (
        categories.select(
            "category_id", explode_date_range(baseline_date, last).alias("report_date")
        )
        .join(daily_counts, ["category_id", "report_date"], "left")
        .fillna(0, ["opened_count", "closed_count"])
        .withColumn(
            "backlog",
            F.expr("sum(opened_count - closed_count)").over(cumulative_window),
        )
        .where(F.col("report_date") > baseline_date)
    )


def incident_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the number of open incidents per category, day by day."""
    tables = Tables(spark, data_dir)
    return compute_daily_backlog(
        tables.incidents, tables.categories, settings.first_day, settings.last_day
    )


def trace_chains(incidents: DataFrame) -> DataFrame:
    """Find each incident's root and depth, following only links to existing, lower ids."""
    parents = incidents.selectExpr("incident_id AS parent")
    join_condition = F.expr(
        "coalesce(prev_incident_id, incident_id) = parent AND parent < incident_id"
    )
    forest = incidents.join(parents, join_condition, "left").selectExpr(
        "incident_id AS node", "parent"
    )
    node_roots = find_roots(forest)
    chains = (
        node_roots.groupBy("root")
        .agg(F.expr("count(*) AS chain_size"))
        .join(incidents.selectExpr("incident_id AS root", "created_at"), "root")
    )
    return lookup(node_roots, chains, "root").selectExpr(
        "node AS incident_id",
        "root AS root_id",
        "int(depth) AS depth",
        "chain_size",
        "created_at AS chain_started_at",
    )


def incident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse predecessor links to find each incident's root and position in its chain."""
    return trace_chains(Tables(spark, data_dir).incidents)
