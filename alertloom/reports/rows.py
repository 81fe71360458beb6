"""Display columns for each episode's row on the board. None of these requires a shuffle."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import links
from alertloom.functions.times import DAY, iso_millis, utc_date, format_utc
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables

logger = logging.getLogger(__name__)

# Display text and markup used by the site.
DEFAULT_LINK_LABEL = "Open Link"
QUOTE_TEMPLATE = (
    '**%s** - %s - [date=%s time=%s displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]'
)

RECENT_DAYS = 90


def render_lines(alerts: DataFrame) -> DataFrame:
    """Render each episode's `time_range`, `link_label` and a `summary` to quote in a reply."""
    end_text = format_utc("ends_at", 16)
    is_same_day = utc_date("starts_at") == utc_date("ends_at")
    end_label = F.when(is_same_day, F.substring(end_text, 12, 5)).otherwise(end_text)
    start_iso = iso_millis("starts_at")
    quote = F.format_string(
        QUOTE_TEMPLATE,
        "identifier",
        "datacenter",
        F.substring(start_iso, 1, 10),
        F.substring(start_iso, 12, 13),
    )
    return alerts.select(
        "alert_id",
        "incident_id",
        F.concat_ws(" - ", format_utc("starts_at", 16), end_label).alias("time_range"),
        F.coalesce(F.expr("nullif(link_text, '')"), F.lit(DEFAULT_LINK_LABEL)).alias(
            "link_label"
        ),
        F.concat_ws(" - ", quote, F.expr("nullif(description, '')")).alias("summary"),
    )


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a report line for every episode."""
    return render_lines(Tables(spark, data_dir).alerts)


def add_time_range_to_links(
    alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the episode's time range to `generator_url` and `link_url`.

    The range ends at `settings.as_of` if `ends_at` is null. The first matching pattern determines
    how a URL is rewritten. Unmatched absolute URLs are unchanged, and URLs without a scheme
    become null.
    """
    rules = [
        (settings.graph_pattern, links.graph_link),
        (settings.dashboard_pattern, links.dashboard_link),
        (settings.logs_pattern, links.logs_link),
    ]
    valid_rules = [
        rule for rule in rules if _is_valid_regex(alerts.sparkSession, rule[0])
    ]
    start = F.col("starts_at")
    end = F.coalesce("ends_at", F.lit(settings.as_of))

    def add_time_range(url: Column) -> Column:
        result = F.when(~links.has_scheme(url), None)
        for pattern, rewrite in valid_rules:
            result = result.when(url.rlike(pattern), rewrite(url, start, end))
        return result.otherwise(url)

    # Transform both URLs as one array: repeating the rules per column makes the generated code
    # exceed the JVM method size limit.
    url_columns = ["generator_url", "link_url"]
    with_scoped_urls = alerts.withColumn(
        "scoped", F.transform(F.array(*url_columns), add_time_range)
    )
    rewritten_urls = {
        name: F.get("scoped", index) for index, name in enumerate(url_columns)
    }
    return with_scoped_urls.withColumns(rewritten_urls).drop("scoped")


def enrich_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scope each episode's graph, dashboard and log links to its time range."""
    enriched = add_time_range_to_links(Tables(spark, data_dir).alerts, settings)
    return enriched.select("alert_id", "generator_url", "link_url")


def flag_silences(
    alerts: DataFrame, as_of: datetime, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Add the `suppressed_on` date and the `recently_suppressed` flag.

    The flag is true if `last_suppressed_at` is at most `lookback_days` days before `as_of`.
    """
    age_micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("last_suppressed_at")
    return alerts.withColumns(
        {
            "recently_suppressed": F.coalesce(
                age_micros <= lookback_days * DAY, F.lit(False)
            ),
            "suppressed_on": utc_date("last_suppressed_at"),
        }
    )


def flag_recently_suppressed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag recently silenced episodes so that responders can recognise known problems."""
    return flag_silences(Tables(spark, data_dir).alerts, settings.as_of).select(
        "alert_id", "incident_id", "status", "recently_suppressed", "suppressed_on"
    )


def _is_valid_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Return whether `pattern` is a non-blank, valid Java regex.

    Spark uses Java regex syntax, and one invalid pattern would fail the whole query.
    """
    if not pattern or pattern.isspace():
        return False
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        logger.warning(
            "ignoring the link pattern %r, which is not a regular expression", pattern
        )
        return False
    return True
