"""Receivers and their routes, stored as JSON documents in the site's key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.documents import parse_json_objects
from alertloom.functions.times import parse_time
from alertloom.sources.tables import Tables

PLUGIN_NAME = "alert-intake"

_RECEIVER_SCHEMA = """
    category_id bigint, assignee_group_id bigint, created_by bigint, created_at string,
    topic_map map<string, bigint>"""


def decode_receivers(store_rows: DataFrame) -> DataFrame:
    """Return one row per receiver, skipping other plugins' rows and unparseable values."""
    plugin_rows = store_rows.where(f"plugin_name = '{PLUGIN_NAME}'")
    return (
        parse_json_objects(plugin_rows, receiver=("store_value", _RECEIVER_SCHEMA))
        .where("receiver IS NOT NULL")
        .selectExpr(
            "row_id",
            "store_key AS token",
            "receiver.category_id",
            "receiver.assignee_group_id",
            "receiver.created_by",
            "receiver.created_at",
            "map_filter(receiver.topic_map, (name, id) -> id IS NOT NULL) AS routes",
        )
        .withColumn("created_at", parse_time("created_at"))
    )


def decode_routes(store_rows: DataFrame) -> DataFrame:
    """Return one row per stored route, mapping (token, alertname) to an `incident_id`."""
    return decode_receivers(store_rows).select(
        "token", F.explode("routes").alias("alertname", "incident_id")
    )


def resolve_receiver_categories(
    store_rows: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each receiver's token and `category_id`, which is null if the category is missing."""
    return (
        decode_receivers(store_rows)
        .selectExpr("token", "category_id AS wanted_category")
        .join(categories, F.expr("wanted_category = category_id"), "left")
        .select("token", "category_id")
    )


def current_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the tables in `folder` and resolve each receiver's current category."""
    tables = Tables(spark, folder)
    return resolve_receiver_categories(tables.store_rows, tables.categories)
