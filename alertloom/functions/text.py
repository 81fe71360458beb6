"""Column expressions for an incident's title, body and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertloom.functions.times import format_utc

# Text and markup displayed on the site.
UNTITLED = "Untitled alert topic"
FIRING_TITLE = "%s (%s firing)"
FIRING_TAG = "firing"
PREVIOUS_LINK = (
    "[Previous alert](%s/t/%s) "
    '[date=%s time=%s format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]\n\n'
)


def render_title(base_title: Column | str, firing_count: Column) -> Column:
    """Render the title, or a placeholder if it is blank, appending the firing count if positive."""
    has_text = F.rlike(base_title, F.lit(r"\P{IsWhite_Space}"))
    base = F.when(has_text, F.concat(base_title)).otherwise(UNTITLED)
    return F.when(
        firing_count > 0, F.format_string(FIRING_TITLE, base, firing_count)
    ).otherwise(base)


def render_body(
    topic_body: Column | str,
    prev_id: Column,
    prev_created_at: Column | str,
    base_url: str,
) -> Column:
    """Render the opening post, linking to the previous incident if `prev_created_at` is set."""
    created = format_utc(prev_created_at, 19)
    link = F.format_string(
        PREVIOUS_LINK,
        F.lit(base_url),
        prev_id,
        F.substring(created, 1, 10),
        F.substring(created, 12, 8),
    )
    return F.concat_ws(
        "",
        topic_body,
        F.when(F.isnotnull(prev_id), "\n\n"),
        F.when(F.isnotnull(prev_created_at), link),
    )


def union_tags(*tag_arrays: Column | str) -> Column:
    """Return the sorted, deduplicated union of tag arrays, ignoring null arrays and null tags."""
    empty = F.expr("CAST(array() AS array<string>)")
    all_tags = F.concat(*(F.coalesce(tags, empty) for tags in tag_arrays))
    return F.sort_array(F.array_except(all_tags, F.expr("array(CAST(NULL AS string))")))


def with_firing_tag(tags: Column, is_firing: Column) -> Column:
    """Return sorted `tags`, adding the firing tag if `is_firing` and removing it otherwise."""
    return union_tags(
        F.array_remove(tags, FIRING_TAG), F.array(F.when(is_firing, FIRING_TAG))
    )
