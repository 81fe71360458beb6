"""Streaming jobs for the alert lifecycle.

Routes are keyed by receiver and alert name, but a snapshot can close alerts that are absent from
it, across all receivers. No keyed stateful operator can handle both, so each micro-batch runs the
batch replay on the rows that can still change. Deliveries must arrive in `seq` order across batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alertloom.functions import exprs
from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.saved import IncrementalRun
from alertloom.lifecycle.state import Site, State, stored_state
from alertloom.operators.timeline import LONG_MIN, Timeline, previous, running_sum
from alertloom.session import together
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import VERDICT, dedupe_deliveries
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import JobOutput, stage
from alertloom.streaming.backfill import backfill
from alertloom.streaming.sinks import versioned_writer


def lifecycle_writer(
    raw: DataFrame,
    output_dir: str,
    site: Callable[[], Site],
    initial: Callable[[], State] | None = None,
) -> DataStreamWriter:
    """Maintain `alerts`, `incidents` and `routes`, starting from `initial()` or an empty state.

    Each micro-batch is validated against the current receivers in `site()` and never revalidated.
    `outcomes` records the result of each delivery, and rejected ones go to `quarantine`. Duplicate
    or late deliveries, whose `seq` is at or below the high-water mark, go to `set_aside`.
    """

    def write_batch(batch: DataFrame, draft: DraftVersion) -> None:
        run = _resume_replay(batch, draft, site(), initial)
        outcomes = _build_delivery_outcomes(run.replay)
        together(
            raw.sparkSession, run.write, lambda: draft.append("outcomes", outcomes)
        )

    return versioned_writer(raw, output_dir, write_batch)


def stream_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the feed on top of the stored state, including stale sweeps, and return the episodes."""
    tables = Tables(spark, data_dir)
    load_state = partial(stored_state, tables, settings)
    load_site = partial(current_site, spark, data_dir, settings)
    writer_factory = partial(lifecycle_writer, site=load_site, initial=load_state)
    return backfill(
        tables, writer_factory, JobOutput(spark, output_dir, "stream_lifecycle")
    ).read("alerts")


def bumps_writer(
    raw: DataFrame, output_dir: str, site: Callable[[], Site]
) -> DataStreamWriter:
    """Append a row to `bumps` whenever a webhook moves a firing incident up the incident list.

    An incident, its episodes and its counters in `tallies` are retained only while it is open.
    Deliveries at or below the `seq` high-water mark go to `set_aside`.
    """

    def write_batch(batch: DataFrame, draft: DraftVersion) -> None:
        run = _resume_replay(batch, draft, site(), None)
        attempts = _count_attempts(run.replay, draft.base)
        _, counters = together(
            raw.sparkSession,
            lambda: run.write(keep_history=False),
            lambda: _write_bumps(draft, stage(attempts)),
        )
        open_incidents = draft.so_far.live("incidents")
        draft.replace("tallies", counters.join(open_incidents, "incident_seq", "semi"))

    return versioned_writer(
        raw.where("NOT kind <=> 'snapshot'"), output_dir, write_batch
    )


def stream_bumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the webhooks from an empty initial state and return the rate-limited bumps."""
    tables = Tables(spark, data_dir)
    writer_factory = partial(bumps_writer, site=partial(current_site, spark, data_dir))
    return backfill(
        tables, writer_factory, JobOutput(spark, output_dir, "stream_bumps")
    ).read("bumps")


def current_site(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> Site:
    """Load the site from the table files currently in `folder`."""
    return Site.of(Tables(spark, folder), settings)


def _resume_replay(
    batch: DataFrame,
    draft: DraftVersion,
    site: Site,
    initial: Callable[[], State] | None,
) -> IncrementalRun:
    """Replay new deliveries and append those at or below the high-water mark to `set_aside`."""
    late_deliveries = batch.where(
        F.col("seq") <= draft.base.marks.get("last_seq", LONG_MIN)
    )
    run, _ = together(
        draft.base.spark,
        lambda: IncrementalRun.of(draft, batch, site, initial),
        lambda: draft.append("set_aside", dedupe_deliveries(late_deliveries)),
    )
    return run


def _build_delivery_outcomes(replay: Replay) -> DataFrame:
    """Return each delivery's `verdict`, `episodes_changed` and, for webhooks, routed incident."""
    routed_webhooks = replay.routing.rows.where("kind = 'webhook'").select(
        "seq", "incident"
    )
    change_counts = replay.revisions.groupBy("seq").agg(
        F.expr("sum(episodes_changed) AS changed")
    )
    return (
        replay.feed.screened.where("seq IS NOT NULL")
        .selectExpr("seq", VERDICT)
        .join(routed_webhooks, "seq", "left")
        .join(change_counts, "seq", "left")
        .selectExpr(
            "seq", "verdict", "incident.*", "coalesce(changed, 0) AS episodes_changed"
        )
    )


def _write_bumps(draft: DraftVersion, attempts: DataFrame) -> DataFrame:
    """Append the accepted attempts to `bumps` and return each incident's updated counters."""
    bumps = attempts.where("bumped").selectExpr(
        "seq",
        "incident_seq",
        "int(bumps) AS bump_no",
        "bumped_at",
        "waiting AS refused_before",
    )
    draft.append("bumps", bumps)
    return attempts.groupBy("incident_seq").agg(
        *exprs("max(bumps) AS bumps", "max_by(IF(bumped, 0, waiting), seq) AS refusals")
    )


def _count_attempts(replay: Replay, version: Version) -> DataFrame:
    """Compute running counts per incident over the saved counters and this batch's attempts.

    `bumps` is the cumulative bump count, and `waiting` counts rejections since the previous bump.
    """
    attempts = replay.bumps.selectExpr(
        "incident.incident_seq",
        "seq",
        "bumped",
        "bumped_at",
        "bigint(bumped) AS bumps",
        "bigint(NOT bumped) AS refusals",
    )
    if version.number:
        saved_counters = version.read("tallies").withColumn("seq", F.lit(LONG_MIN))
        attempts = attempts.unionByName(saved_counters, allowMissingColumns=True)
    return (
        Timeline.of(attempts, ["incident_seq"], ["seq"], replay.feed.busiest)
        .scan(bumps=running_sum("bumps"), refusals=running_sum("refusals"))
        .scan(answered=previous("IF(bumped, refusals, NULL)"))
        .derive(waiting="refusals - coalesce(answered, 0)")
        .rows
    )
