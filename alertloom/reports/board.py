"""Incident status boards and the episode data needed to render them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.times import iso_millis
from alertloom.lifecycle.summaries import with_incident_key, episode_sort_key
from alertloom.operators.timeline import Timeline, running_sum
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput

# Heading for each status shown on the board, in display order.
HEADINGS = {
    "firing": "Firing",
    "suppressed": "Silenced",
    "stale": "Stale",
    "resolved": "History",
}
# A status with more episodes than this starts collapsed, and so does every later status.
COLLAPSE_THRESHOLD = 30

# Episode fields included in the exported JSON.
EXPORT_COLUMNS = [
    "identifier",
    "status",
    "datacenter",
    "description",
    "starts_at",
    "ends_at",
    "external_url",
    "generator_url",
    "link_url",
    "link_text",
    "last_suppressed_at",
]
EPISODES_PER_PAGE = 500


def build_boards(
    alerts: DataFrame, collapse_threshold: int = COLLAPSE_THRESHOLD
) -> DataFrame:
    """Return one board section per incident, status and datacenter, numbered in display order.

    Window functions run on aggregated sections, so their cost doesn't grow with the episode count.
    """
    sections = (
        with_incident_key(alerts.withColumn("stored", episode_sort_key(alerts)))
        .where(F.col("status").isin(*HEADINGS))
        .groupBy(
            "incident", "status", F.expr("coalesce(datacenter, 'null') AS datacenter")
        )
        .agg(
            *exprs(
                "count(*) AS alert_count",
                "min_by(external_url, stored) AS heading_link",
                "count_if(description != '') > 0 AS show_description",
            )
        )
        .withColumn(
            "place",
            F.array_position(F.lit(list(HEADINGS)), F.col("status")).cast("int"),
        )
    )
    incident_window = Window.partitionBy("incident")
    status_window = incident_window.orderBy("place")
    exceeds_threshold = (
        F.sum("alert_count").over(status_window.rangeBetween(0, 0)) > collapse_threshold
    )
    return sections.withColumn("crowded", exceeds_threshold).select(
        "incident.*",
        "status",
        "datacenter",
        F.element_at(F.lit(list(HEADINGS.values())), F.col("place")).alias("heading"),
        F.row_number()
        .over(incident_window.orderBy("place", "datacenter"))
        .alias("section_no"),
        "alert_count",
        "heading_link",
        "show_description",
        F.bool_or("crowded").over(status_window).alias("collapsed"),
    )


def incident_board(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Build every incident's status board, with large sections collapsed."""
    return build_boards(Tables.current(spark, data_dir, state_dir).alerts)


def nest_episodes(alerts: DataFrame, per_page: int = EPISODES_PER_PAGE) -> DataFrame:
    """Serialise each incident's episodes to paginated JSON arrays, in insertion order.

    The episode count per incident is unbounded, so there is no page limit. Incidents that fit in
    one task are numbered and paginated in the same partition, avoiding another shuffle.
    """
    episode_struct = F.struct(
        *(
            iso_millis(name).alias(name) if name.endswith("_at") else name
            for name in EXPORT_COLUMNS
        )
    )
    ordered_json_expr = (
        "array_join(sort_array(collect_list(struct(number, json))).json, ',')"
    )

    def paginate(timeline: Timeline) -> DataFrame:
        return (
            timeline.scan(number=running_sum("1"))
            .rows.withColumn(
                "json", F.to_json(episode_struct, {"ignoreNullFields": "false"})
            )
            .groupBy("incident", F.expr(f"(number - 1) DIV {per_page} + 1 AS page"))
            .agg(
                *exprs(
                    "count(*) AS episodes",
                    f"'[' || {ordered_json_expr} || ']' AS alert_data",
                )
            )
            .select("incident.*", "page", "episodes", "alert_data")
        )

    episodes = with_incident_key(alerts).select(
        "incident", episode_sort_key(alerts).alias("stored"), *EXPORT_COLUMNS
    )
    non_skewed, skewed = Timeline.of(
        episodes, ["incident"], ["stored"], stored=True
    ).split()
    if skewed is None:
        return paginate(non_skewed)
    return paginate(non_skewed.transform(lambda df: df.repartition("incident"))).union(
        paginate(skewed)
    )


def export_alert_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Write each incident's episodes to `alert_data` as the JSON payload for its web page."""
    pages = nest_episodes(Tables.current(spark, data_dir, state_dir).alerts)
    return JobOutput(spark, output_dir, "export_alert_data").save("alert_data", pages)
