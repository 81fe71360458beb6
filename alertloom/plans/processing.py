"""Jobs that apply the feed to the stored tables and save the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.lifecycle.folder import StateStore
from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.state import EPISODE_ID, Site, State, stored_state
from alertloom.session import together
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import SNAPSHOTS, WEBHOOKS_AND_CONTROLS
from alertloom.sources.tables import Tables
from alertloom.sources.versions import Version
from alertloom.sources.workspace import JobOutput, new_scratch_path, scratch


def process_webhooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply webhooks and close events to the stored tables, and return the merged episodes.

    Writes `alerts`, `incidents`, `routes` and a `quarantine` table of rejected deliveries.
    """
    with scratch(spark):
        replay = _replay_excluding_kinds(SNAPSHOTS, Tables(spark, data_dir), settings)
        return _save_state(
            replay, JobOutput(spark, output_dir, "process_webhooks")
        ).alerts


def resync_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile stored episodes with snapshots: apply silences and mark unreported episodes stale.

    Writes the same tables as `process_webhooks`, plus `sweeps`. Returns every episode, with
    `stale_seq` identifying the snapshot that marked it stale, if any.
    """
    output = JobOutput(spark, output_dir, "resync_snapshots")
    episode_key = f"struct({', '.join(EPISODE_ID)}) AS episode"
    with scratch(spark):
        replay = _replay_excluding_kinds(
            WEBHOOKS_AND_CONTROLS, Tables(spark, data_dir), settings
        )
        alerts = _save_state(replay, output).alerts
        stale_episodes = replay.history.episodes.where("sweep IS NOT NULL")
        sweeps = output.save("sweeps", stale_episodes.selectExpr(episode_key, "sweep"))
    return (
        alerts.selectExpr("*", episode_key)
        .join(sweeps, "episode", "left")
        .selectExpr(
            *EPISODE_ID,
            "incident_id",
            "external_url",
            "identifier",
            "status",
            "description",
            "starts_at",
            "last_suppressed_at",
            "sweep.seq AS stale_seq",
        )
    )


def rebuild_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild all tables from the delivery log alone, and return each incident's final state.

    Use this to recover lost tables or to reprocess the log after a rule change. Writes the same
    tables as `process_webhooks`.
    """
    tables = Tables(spark, data_dir)
    with scratch(spark):
        replay = Replay.of(tables.deliveries, Site.of(tables, settings))
        state = _save_state(replay, JobOutput(spark, output_dir, "rebuild_incidents"))
    return state.incidents.select(
        "incident_seq",
        "token",
        "alertname",
        "closed",
        "title",
        "topic_body",
        "tags",
        "bumped_at",
    )


def advance_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    through_seq: int | None = None,
    settings: Settings = DEFAULTS,
) -> Version:
    """Apply unprocessed deliveries up to `through_seq`, and commit a new version to `state_dir`.

    This is the incremental job to schedule. The first run starts from the stored tables in
    `data_dir`, and later runs start from the latest complete version. Late-arriving deliveries are
    held in `set_aside` until `repair_state` applies them. A run with no new deliveries is a no-op.
    """
    return StateStore(Tables(spark, data_dir), state_dir, settings).advance(through_seq)


def repair_state(
    spark: SparkSession, data_dir: str, state_dir: str, settings: Settings = DEFAULTS
) -> Version:
    """Apply late deliveries to `state_dir` at their sequence positions, and log `corrections`."""
    return StateStore(Tables(spark, data_dir), state_dir, settings).repair()


def sync_state(spark: SparkSession, data_dir: str, state_dir: str) -> Version:
    """Propagate the site's deletions to `state_dir`, and log them in its `removed` table."""
    return StateStore(Tables(spark, data_dir), state_dir).sync()


def process_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process the whole feed in incremental runs, and return the final version's episodes.

    Each run commits a version to `output_dir`, so a failure loses at most one run's work. If
    deliveries arrived late for a range that an earlier call processed, a final repair run applies
    them.
    """
    tables = Tables(spark, data_dir)
    state_store = StateStore(
        tables, output_dir or new_scratch_path(spark, "process_feed"), settings
    )
    for through_seq in [*tables.seq_cuts(runs), None]:
        version = state_store.advance(through_seq)
    return (state_store.repair() if version.folders("set_aside") else version).read(
        "alerts"
    )


def _replay_excluding_kinds(
    excluded_kinds: Sequence[str], tables: Tables, settings: Settings
) -> Replay:
    """Replay the feed without `excluded_kinds`, which another job handles.

    Unknown and null kinds pass the filter so that they are quarantined.
    """
    deliveries = tables.deliveries.where(
        ~F.col("kind").isin(*excluded_kinds) | F.isnull("kind")
    )
    return Replay.of(
        deliveries, Site.of(tables, settings), lambda: stored_state(tables, settings)
    )


def _save_state(replay: Replay, output: JobOutput) -> State:
    alerts = replay.alerts
    *state_tables, _ = together(
        replay.spark,
        lambda: output.save("alerts", alerts),
        lambda: output.save("incidents", replay.incidents),
        lambda: output.save("routes", replay.routing.routes),
        lambda: output.save("quarantine", replay.feed.rejected),
    )
    return State(*state_tables)
