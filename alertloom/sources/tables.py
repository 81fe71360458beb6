"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.sources.versions import Version

SCHEMAS = {
    "deliveries": "seq bigint, received_at timestamp, token string, kind string, body string",
    "alerts": """
        alert_id bigint, incident_id bigint, external_url string, identifier string,
        status string, datacenter string, description string, starts_at timestamp,
        ends_at timestamp, generator_url string, link_url string, link_text string,
        last_suppressed_at timestamp""",
    "incidents": """
        incident_id bigint, prev_incident_id bigint, token string, alertname string,
        category_id bigint, base_title string, topic_body string, tags array<string>,
        closed boolean, created_at timestamp, bumped_at timestamp, closed_at timestamp,
        deleted_at timestamp, assignee_user_id bigint, assignee_group_id bigint""",
    "store_rows": "row_id bigint, plugin_name string, store_key string, store_value string",
    "incident_fields": "field_id bigint, incident_id bigint, field_name string, field_value string",
    "legacy_alerts": """
        legacy_id bigint, incident_id bigint, external_url string, identifier string,
        status string, datacenter string, description string, starts_at timestamp,
        ends_at timestamp, graph_url string, logs_url string, grafana_url string""",
    "site_users": "user_id bigint, username string",
    "site_groups": "group_id bigint, group_name string",
    "categories": "category_id bigint, category_name string",
}


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(name))


@dataclass(frozen=True)
class Tables:
    """Input tables, read from NAME.parquet under `data_dir` unless overridden in `given`."""

    spark: SparkSession
    data_dir: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    alerts = _table_property("alerts")
    incidents = _table_property("incidents")
    store_rows = _table_property("store_rows")
    incident_fields = _table_property("incident_fields")
    legacy_alerts = _table_property("legacy_alerts")
    site_users = _table_property("site_users")
    site_groups = _table_property("site_groups")
    categories = _table_property("categories")

    @classmethod
    def current(
        cls, spark: SparkSession, data_dir: str, state_dir: str | None
    ) -> Tables:
        """Return the tables, using the latest `alerts` and `incidents` in `state_dir` if set."""
        if state_dir is None:
            return cls(spark, data_dir)
        version = Version.latest(spark, state_dir)
        return cls(
            spark,
            data_dir,
            {name: version.read(name) for name in ("alerts", "incidents")},
        )

    def read(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The raw deliveries, in enough partitions to keep most cores busy.

        JSON compresses so well that the input can be slow to parse yet fit in a few file splits.
        Only then is it repartitioned before parsing. Partitioning by `seq` means deduplication
        needs no further shuffle.
        """
        raw_df = self.read("deliveries")
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            raw_df.repartition(parallelism, "seq")
            if 2 * self.feed_splits <= parallelism
            else raw_df
        )

    @cached_property
    def feed_splits(self) -> int:
        """The number of input partitions in a scan of the deliveries table."""
        return self.read("deliveries").rdd.getNumPartitions()

    def seq_cuts(self, num_ranges: int) -> list[int]:
        """Return ascending `seq` boundaries for about `num_ranges` ranges of similar size."""
        if num_ranges < 2:
            return []
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        boundaries = (
            self.read("deliveries")
            .select(F.percentile_approx("seq", quantiles))
            .first()[0]
        )
        return sorted(set(boundaries or []))
