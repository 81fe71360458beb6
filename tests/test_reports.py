"""Boundary-case tests for incident boards, lists and link enrichment."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pytest

from alertloom.reports import board, lists, rows
from alertloom.settings import Settings
from alertloom.sources.tables import Tables
from tests.compare import assert_same_rows, collect_values
from tests.sequential import read_table
from tests.sites import at


def build_expected_link(url, start, end):
    def format_iso(timestamp):
        return (
            timestamp.astimezone(UTC)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )

    def set_query_params(query, params):
        items = query.split("&") if query else []
        for name, value in params.items():
            indices = [
                i for i, item in enumerate(items) if item.partition("=")[0] == name
            ]
            items = [item for i, item in enumerate(items) if i not in indices]
            items.insert(
                indices[0] if indices else len(items), f"{name}={quote(str(value))}"
            )
        return "&".join(items)

    if not re.match("[A-Za-z]+://", url or ""):
        return None
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    millisecond = timedelta(milliseconds=1)
    start_ms, end_ms = (
        (timestamp - epoch) // millisecond for timestamp in (start, end)
    )
    base_url, separator, fragment = url.partition("#")
    if "/graph?g0.expr=" in url:
        params = {
            "g0.range_input": f"{math.ceil((end_ms - start_ms) / 1000 + 600)}s",
            "g0.end_input": format_iso(end + timedelta(minutes=5)),
            "g0.tab": 0,
        }
    elif "/d/" in url:
        params = {"from": start_ms, "to": end_ms}
    elif "/app/kibana" in url:
        page, query = (fragment.split("?") + [""])[:2]
        time_range = (
            f"(time:(from:'{format_iso(start)}',mode:absolute,to:'{format_iso(end)}'))"
        )
        return f"{base_url}#{page}?{set_query_params(query, {'_g': time_range})}"
    else:
        return url
    page, _, query = base_url.partition("?")
    return f"{page}?{set_query_params(query, params)}{separator}{fragment}"


def test_enrich_links_matches_reference_implementation(spark, data_dir):
    expected = [
        row
        | {
            column: build_expected_link(
                row[column], row["starts_at"], row["ends_at"] or at()
            )
            for column in ("generator_url", "link_url")
        }
        for row in read_table(data_dir, "alerts")
    ]
    assert_same_rows(rows.enrich_links(spark, data_dir), expected)


def test_enrich_links_adds_time_range_to_graph_and_log_urls(spark, site):
    site.episode(
        starts_at=at(-10, microseconds=526_999),
        ends_at=at(-1, microseconds=870_002),
        generator_url="https://m.example/graph?g0.expr=up&g0.tab=1",
        link_url="https://l.example/app/kibana#/find?_g=()&_a=(x:!())",
    )
    [(graph_url, logs_url)] = collect_values(
        rows.enrich_links(spark, site.write()), "generator_url", "link_url"
    )
    assert graph_url == (
        "https://m.example/graph?g0.expr=up&g0.tab=0&g0.range_input=1141s"
        "&g0.end_input=2026-07-01T00%3A04%3A00.870Z"
    )
    assert logs_url == (
        "https://l.example/app/kibana#/find?_g=%28time%3A%28from%3A%272026-06-30T23%3A50%3A00.526Z"
        "%27%2Cmode%3Aabsolute%2Cto%3A%272026-06-30T23%3A59%3A00.870Z%27%29%29&_a=(x:!())"
    )


@pytest.mark.parametrize("pattern", ["", " ", "/d/("])
def test_blank_and_invalid_patterns_match_nothing(spark, site, pattern):
    site.episode(link_url="https://b.example/d/( x")
    enriched_df = rows.enrich_links(
        spark, site.write(), Settings(dashboard_pattern=pattern)
    )
    assert collect_values(enriched_df, "link_url") == ["https://b.example/d/( x"]


def test_status_over_threshold_collapses_its_own_and_later_sections(spark, site):
    for status, count in {
        "firing": 30,
        "suppressed": 31,
        "resolved": 1,
        "silenced": 40,
    }.items():
        for i in range(count):
            site.episode(status=status, datacenter=[None, "Z"][i % 2])
    sections_df = board.incident_board(spark, site.write())
    assert collect_values(
        sections_df, "section_no", "heading", "datacenter", "collapsed"
    ) == [
        (1, "Firing", "Z", False),
        (2, "Firing", "null", False),
        (3, "Silenced", "Z", True),
        (4, "Silenced", "null", True),
        (5, "History", "null", True),
    ]


def test_export_round_trip(spark, data_dir):
    def serialize_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        return value

    alerts = sorted(
        read_table(data_dir, "alerts"), key=lambda a: (a["incident_id"], a["alert_id"])
    )
    expected = [
        (a["incident_id"], {c: serialize_value(a[c]) for c in board.EXPORT_COLUMNS})
        for a in alerts
    ]
    small_pages_df = board.nest_episodes(Tables(spark, data_dir).alerts, per_page=7)
    for pages_df in (board.export_alert_data(spark, data_dir), small_pages_df):
        pages = collect_values(pages_df, "incident_id", "page", "alert_data")
        assert [
            (row[0], episode) for row in pages for episode in json.loads(row[2])
        ] == expected
    assert max(collect_values(small_pages_df, "episodes")) == 7


def test_list_filter_options(spark, site):
    site.add("categories", category_id=2, category_name="General")
    site.incident(1)
    site.incident(2, category_id=2)
    site.incident(3, closed=True)
    site.incident(4)
    for incident_id, status in enumerate(
        ["firing", "firing", "firing", "suppressed"], start=1
    ):
        site.episode(status=status, incident_id=incident_id)
    site.episode(status="stale")
    data_dir = site.write()

    assert collect_values(lists.firing_incidents(spark, data_dir), "incident_id") == [1]
    assert collect_values(
        lists.firing_incidents(spark, data_dir, [2]), "incident_id"
    ) == [2]
    unfiltered_df = lists.filter_incident_list(spark, data_dir, status=None)
    assert collect_values(unfiltered_df, "incident_id") == [1, 2, 3, 4]
    for selection, alert_ids in {
        "firing": [1, 2],
        "stale": [5],
        "active": [1, 2, 4],
    }.items():
        assert (
            collect_values(lists.active_alerts(spark, data_dir, selection), "alert_id")
            == alert_ids
        )
    with pytest.raises(ValueError, match="selection"):
        lists.active_alerts(spark, data_dir, "resolved")
