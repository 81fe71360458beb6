"""Build alert episodes from observations.

For each alert key, in `seq` order:

- firing opens an episode if none is active, and otherwise overwrites the active one's values;
- suppressed and resolved only update an active episode, and resolved ends it;
- a snapshot that omits the alert marks the episode stale, once its grace period has expired.

Each key's observations are sessionized into *runs*, split at resolutions and at such snapshots.
Within a run, all values are derived from neighbouring rows. Only whether an episode continues into
the next run depends on earlier state, and that is computed on one narrow row per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE
from alertloom.lifecycle.state import ALERT_COLUMNS, EPISODE_ID
from alertloom.lifecycle.sweeps import GRACE_END_EXPR, SweepIndex
from alertloom.operators.bloom import BloomFilter
from alertloom.operators.leases import grant_leases
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import (
    LONG_MAX,
    LONG_MIN,
    Timeline,
    following,
    latest,
    previous,
    running_min,
)
from alertloom.sources.workspace import stage

ALERT_PARTITION_KEY = ["incident", "external_url", "identifier"]

# Columns that only firing observations write.
DETAILS = ["datacenter", "generator_url", "link_url", "link_text"]
_DETAILS_STRUCT = f"struct({', '.join(DETAILS)})"

# The episode's state after a step, used as its final state if that step is the last.
_FINAL_STATE_STRUCT = (
    "struct(seq, status, description, ends_at, details, silence, snapshots_through)"
)


@dataclass(frozen=True)
class History:
    """The change history and final state of the episodes that a feed can affect.

    Attributes:
        steps: Observations that opened an episode or matched an active one, with most duplicates
            removed. `episode.seq` is the opening `seq`, or `LONG_MIN` for stored episodes.
        episodes: The final values of each episode, with `last_seq`, its last observation;
            `silenced_seq`, the last one to silence it; `sweep`, the snapshot that marked it stale;
            `swept_status`, its status before that; and `stored`, its pre-feed values, if any.
    """

    steps: DataFrame
    episodes: DataFrame

    @property
    def alerts(self) -> DataFrame:
        """The episodes projected to the `State.alerts` schema."""
        return self.episodes.select("*", "incident.*").select(*ALERT_COLUMNS)


def track_episodes(
    observations: DataFrame,
    stored_episodes: DataFrame | None = None,
    sweeps: SweepIndex | None = None,
    closings: DataFrame | None = None,
    at_most: int | None = None,
    keep_steps: bool = False,
) -> History:
    """Apply routed observations to the stored active episodes, opening new ones as needed.

    Args:
        observations: Alerts with their delivery's `seq` and `received_at`, the open `incident`
            they were routed to and, if `sweeps` is given, the columns from `count_snapshots`.
        stored_episodes: Active episodes of unclosed incidents, with an `incident` column.
            A key may have several.
        sweeps: Index of the snapshots used to mark episodes stale.
        closings: Each incident's `closed_seq`, after which its episodes cannot be marked stale.
        at_most: Upper bound on the number of observations, and of stored episodes, per key.
        keep_steps: Whether to stage the steps because the caller will also read them.
    """
    if not sweeps:
        observations = observations.selectExpr(
            "*", "0L snapshots_before", "0L snapshots_through"
        )
    steps = _build_steps(observations, stored_episodes, at_most)
    steps = (
        _assign_episodes_across_runs(stage(steps), sweeps, at_most)
        if sweeps
        else _assign_episodes_within_runs(steps)
    )
    if keep_steps or sweeps or stored_episodes is not None:
        steps = stage(steps)

    episodes = _build_new_episodes(steps)
    if stored_episodes is not None:
        episodes = episodes.unionByName(
            _update_stored_episodes(steps, stored_episodes, at_most),
            allowMissingColumns=True,
        )
    return History(steps, _mark_stale(episodes, sweeps, closings))


def _build_steps(
    observations: DataFrame, stored_episodes: DataFrame | None, at_most: int | None
) -> DataFrame:
    """Order each key's observations, split them into runs and detect changes between rows."""
    events = observations.selectExpr(
        *ALERT_PARTITION_KEY,
        "seq",
        "pos",
        "received_at",
        "status",
        "starts_at",
        "ends_at",
        "description",
        f"IF(status = 'firing', {_DETAILS_STRUCT}, NULL) AS details",
        "snapshots_before",
        "snapshots_through",
    )
    if stored_episodes is not None:
        # A key stays active as long as its latest stored episode, so one seed row is enough.
        seed_rows = stored_episodes.groupBy(*ALERT_PARTITION_KEY).agg(
            *exprs(
                "max(starts_at) AS starts_at",
                f"{LONG_MIN} AS seq",
                "0 AS pos",
                "'firing' AS status",
                "0L AS snapshots_through",
            )
        )
        events = events.unionByName(seed_rows, allowMissingColumns=True)

    silence_expr = "struct(seq, received_at, description, follows_stored)"
    firing_expr = f"IF(status = 'firing', struct({GRACE_END_EXPR} AS expires, seq, pos, starts_at), NULL)"
    # A run's first row looks ahead to the next firing, which opens an episode from its `seq` on.
    run_start_expr = f"struct(seq, coalesce({firing_expr}, next_firing) AS firing)"
    timeline = (
        Timeline.of(events, ALERT_PARTITION_KEY, ["seq"], at_most)
        # Deduplicate to each key's first observation per delivery, even if its status is unknown.
        .first_of_ties("pos")
        .where("status IN ('firing', 'suppressed', 'resolved')")
        .scan(
            prior=previous("struct(seq, status, description, snapshots_through)"),
            prior_details=previous("details"),
            next_firing=following(firing_expr),
            listed_again=following("snapshots_before"),
        )
        .derive(
            starts_run="""prior IS NULL OR prior.status = 'resolved'
                OR prior.snapshots_through < snapshots_before""",
            ends_run="""listed_again IS NULL OR status = 'resolved'
                OR snapshots_through < listed_again""",
            differs="""NOT (status <=> prior.status AND description <=> prior.description
                AND (details IS NULL OR details <=> prior_details))""",
            details="coalesce(details, prior_details)",
            follows_stored=f"prior.seq <=> {LONG_MIN}",
        )
        .scan(
            head=latest(f"IF(starts_run, {run_start_expr}, NULL)"),
            silence=latest(
                f"IF(status = 'suppressed' AND differs, {silence_expr}, NULL)"
            ),
        )
        .where("differs OR starts_run OR ends_run")
    )
    return timeline.rows.selectExpr(
        *ALERT_PARTITION_KEY,
        "seq",
        "received_at",
        "status",
        "description",
        "ends_at",
        "details",
        "silence",
        "differs",
        "follows_stored",
        "prior.status AS old_status",
        "prior_details.datacenter AS old_datacenter",
        "prior_details IS NOT NULL AS fired_before",
        "head.seq AS run",
        "ends_run",
        "snapshots_through",
        "listed_again",
        "IF(head.firing.seq <= seq, head.firing, NULL) AS opening",
    )


def _assign_episodes_within_runs(steps: DataFrame) -> DataFrame:
    """Assign each step to the episode opened in its own run.

    Without snapshots, only resolutions split runs, so no episode spans more than one.
    """
    return steps.where("opening IS NOT NULL").selectExpr(
        "* EXCEPT (opening)",
        "opening AS episode",
        f"IF(ends_run, {LONG_MAX}, NULL) AS cutoff",
    )


def _assign_episodes_across_runs(
    steps: DataFrame, sweeps: SweepIndex, at_most: int | None
) -> DataFrame:
    """Add `episode` to each step, and `cutoff` to the last step of each run.

    An episode's last run is the first one whose cutoff is after its grace period. Until then
    it holds a lease on the key, and later runs update it instead of opening a new episode.

    Most runs open and end their own episode. Only the steps of the remaining runs are shuffled.
    """
    runs = steps.where("ends_run").select(
        *ALERT_PARTITION_KEY,
        "run",
        "status",
        "opening",
        "snapshots_through",
        "listed_again",
    )
    runs = sweeps.latest_arrival(runs, "listed_again", "missed_until").selectExpr(
        *ALERT_PARTITION_KEY,
        "run",
        f"IF(status = 'resolved' OR listed_again IS NULL, {LONG_MAX}, missed_until) AS cutoff",
        f"""coalesce(opening, struct({LONG_MIN} AS expires, bigint(NULL) AS seq, int(NULL) AS pos,
            timestamp(NULL) AS starts_at)) AS claim""",
    )
    timeline = Timeline.of(runs, ALERT_PARTITION_KEY, ["run"], at_most).scan(
        clock=previous("cutoff")
    )
    leases = grant_leases(timeline.derive(clock=f"coalesce(clock, {LONG_MAX})"))
    run_key = [*ALERT_PARTITION_KEY, "run"]
    carryover_runs = leases.where(f"NOT (holder <=> claim AND cutoff <=> {LONG_MAX})")
    run_assignments = stage(carryover_runs.select(*run_key, "holder", "cutoff"))
    candidate_steps, unmatched_steps = BloomFilter.of(
        run_assignments, f"struct({', '.join(run_key)})"
    ).split(steps)
    assigned_steps = lookup(
        candidate_steps, run_assignments, run_key, "left"
    ).selectExpr(
        "* EXCEPT (opening, holder, cutoff)",
        "coalesce(holder, opening) AS episode",
        f"IF(ends_run, IF(holder IS NULL, {LONG_MAX}, cutoff), NULL) AS cutoff",
    )
    return assigned_steps.where("episode.seq <= seq").unionByName(
        _assign_episodes_within_runs(unmatched_steps)
    )


def _build_new_episodes(steps: DataFrame) -> DataFrame:
    """Build the episodes opened by the feed, taking the final values from each one's last step."""
    silence_expr = "IF(silence.seq > episode.seq, silence, NULL)"
    return steps.where(
        f"episode.seq > {LONG_MIN} AND cutoff > episode.expires"
    ).selectExpr(
        *ALERT_PARTITION_KEY,
        "bigint(NULL) AS alert_id",
        "episode.seq AS opened_seq",
        "episode.pos AS opened_pos",
        "episode.starts_at",
        "status",
        "description",
        "ends_at",
        "details.*",
        f"{silence_expr}.received_at AS last_suppressed_at",
        f"{silence_expr}.seq AS silenced_seq",
        "seq AS last_seq",
        "snapshots_through",
    )


def _update_stored_episodes(
    steps: DataFrame, stored_episodes: DataFrame, at_most: int | None
) -> DataFrame:
    """Update each stored episode with the values from its last step.

    Episodes that share a key have their own start times, so each may end in a different run: the
    first whose cutoff is after its grace period. A running minimum in descending time finds it.
    """
    run_ends = steps.where(f"episode.seq = {LONG_MIN} AND ends_run").selectExpr(
        *ALERT_PARTITION_KEY,
        "-cutoff AS descent",
        "1 AS is_ending",
        "seq AS tie",
        f"{_FINAL_STATE_STRUCT} AS ending",
    )
    probe_rows = stored_episodes.selectExpr(
        "*",
        f"-({GRACE_END_EXPR}) AS descent",
        "0 AS is_ending",
        f"xxhash64({', '.join(EPISODE_ID)}) AS tie",
    )
    combined = probe_rows.unionByName(run_ends, allowMissingColumns=True)
    timeline = (
        Timeline.of(
            combined, ALERT_PARTITION_KEY, ["descent", "is_ending", "tie"], at_most
        )
        .scan(ending=running_min("ending"))
        .where("is_ending = 0")
        # A silence that duplicates the stored values is a no-op, even for the timestamp.
        .derive(
            silence="""IF(ending.silence.follows_stored AND status = 'suppressed'
                AND description <=> ending.silence.description, NULL, ending.silence)"""
        )
        .derive(written=f"""ending.seq > {LONG_MIN}
                AND (ending.status != 'suppressed' OR silence IS NOT NULL)""")
    )
    return timeline.rows.selectExpr(
        *ALERT_PARTITION_KEY,
        *EPISODE_ID,
        "starts_at",
        *(
            f"IF(written, ending.{c}, {c}) AS {c}"
            for c in ("status", "description", "ends_at")
        ),
        *(
            f"IF(ending.details IS NULL, {c}, ending.details.{c}) AS {c}"
            for c in DETAILS
        ),
        "coalesce(silence.received_at, last_suppressed_at) AS last_suppressed_at",
        "silence.seq AS silenced_seq",
        "ending.seq AS last_seq",
        "ending.snapshots_through",
        f"struct(status, description, ends_at, {_DETAILS_STRUCT} AS details) AS stored",
    )


def _mark_stale(
    episodes: DataFrame, sweeps: SweepIndex | None, closings: DataFrame | None
) -> DataFrame:
    """Mark episodes stale if a snapshot omits them after their last step and grace period.

    The lookup takes several joins, so it runs on a narrow projection of the active episodes.
    Ended episodes, which are the majority, are not shuffled.
    """
    if sweeps:
        join_keys = [
            "incident",
            "external_url",
            "snapshots_through",
            "starts_at",
            "status",
        ]
        active = episodes.where(IS_ACTIVE)
        ended = episodes.where(f"({IS_ACTIVE}) IS NOT TRUE")
        first_sweeps = sweeps.first_after_grace(active.select(*join_keys).distinct())
        if closings is not None:
            first_sweeps = lookup(first_sweeps, closings, "incident", "left").where(
                "closed_seq IS NULL OR sweep.seq < closed_seq"
            )
        active_with_sweeps = lookup(
            active, first_sweeps.select(*join_keys, "sweep"), join_keys, "left"
        )
        episodes = active_with_sweeps.unionByName(ended, allowMissingColumns=True)
    else:
        null_sweep_expr = "CAST(NULL AS struct<seq bigint, received_at timestamp, token string>) AS sweep"
        episodes = episodes.selectExpr("*", null_sweep_expr)
    return episodes.withColumns(
        {
            "swept_status": F.col("status"),
            "status": F.expr("IF(sweep IS NULL, status, 'stale')"),
        }
    ).drop("snapshots_through")
