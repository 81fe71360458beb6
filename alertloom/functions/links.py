"""Rewrite graph, dashboard and log URLs to show an alert's time range."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertloom.functions.times import SECOND, iso_millis

# Seconds of padding on either side of the alert in a graph.
GRAPH_MARGIN = 300
# The time filter that the log search page reads from its URL.
LOG_TIME_FILTER = "(time:(from:'%s',mode:absolute,to:'%s'))"

# Both patterns split a URL into three groups: prefix, query string to edit, and suffix.
_MAIN_QUERY_PATTERN = r"(?s)^([^?#]*)\??([^#]*)(.*)"
_FRAGMENT_QUERY_PATTERN = r"^([^#]*#[^?]*)\??([^?]*)()"


def has_scheme(url: Column) -> Column:
    """Return whether `url` is absolute, as links are required to be."""
    return url.rlike("^[A-Za-z]+://")


def graph_link(url: Column, start: Column, end: Column) -> Column:
    """Build a metric graph link covering the alert's time range, padded on both sides."""
    range_seconds = (
        F.ceil((F.unix_millis(end) - F.unix_millis(start)) / 1000) + 2 * GRAPH_MARGIN
    )
    range_end = F.timestamp_micros(F.unix_micros(end) + GRAPH_MARGIN * SECOND)
    parameters = {
        "g0.range_input": F.concat(range_seconds.cast("string"), F.lit("s")),
        "g0.end_input": iso_millis(range_end),
        "g0.tab": F.lit("0"),
    }
    return _set_parameters(url, _MAIN_QUERY_PATTERN, parameters)


def dashboard_link(url: Column, start: Column, end: Column) -> Column:
    """Build a dashboard link with its time range in epoch milliseconds."""
    parameters = {
        "from": F.unix_millis(start).cast("string"),
        "to": F.unix_millis(end).cast("string"),
    }
    return _set_parameters(url, _MAIN_QUERY_PATTERN, parameters)


def logs_link(url: Column, start: Column, end: Column) -> Column:
    """Build a log search link with its time filter in the URL fragment."""
    with_fragment = F.when(url.contains("#"), url).otherwise(F.concat(url, F.lit("#")))
    time_filter = F.format_string(LOG_TIME_FILTER, iso_millis(start), iso_millis(end))
    return _set_parameters(with_fragment, _FRAGMENT_QUERY_PATTERN, {"_g": time_filter})


def _set_parameters(
    url: Column, pattern: str, parameters: Mapping[str, Column]
) -> Column:
    """Set each query parameter at its first occurrence, or append it, preserving all others."""
    prefix, query, suffix = (
        F.regexp_extract(url, pattern, group) for group in (1, 2, 3)
    )
    query = F.regexp_replace(query, r"(?s)^(?=.)", "&")
    for name, value in parameters.items():
        # Splitting removes every occurrence; the new value is inserted in place of the first.
        segments = F.split(query, rf"&{re.escape(name)}(=[^&]*)?(?=&|\z)")
        encoded_param = F.concat(F.lit(f"&{name}="), F.url_encode(value))
        query = F.array_join(F.array_insert(segments, 2, encoded_param), "")
    return F.concat(prefix, F.lit("?"), F.substr(query, F.lit(2)), suffix)
