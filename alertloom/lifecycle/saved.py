"""Persist lifecycle state as versioned tables, updated by both batch runs and micro-batches.

Live rows of `alerts`, `incidents` and `routes` are bucketed by incident. A run reads only the
buckets its deliveries can affect, and later versions reuse the directories of all other buckets.
`seen` records the `seq` of every delivery that was applied or quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from alertloom.functions.status import IS_ACTIVE, ROUTE_KEY
from alertloom.lifecycle.feed import Feed
from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.routing import explode_snapshots
from alertloom.lifecycle.state import ALERT_COLUMNS, INCIDENT_STRUCT, Site, State
from alertloom.operators.bloom import BloomFilter
from alertloom.operators.lookups import lookup
from alertloom.session import together
from alertloom.sources.versions import DraftVersion, Version

# Read when a state directory is initialized. Set it far above the number of incidents per run.
BUCKETS_SETTING = "spark.alertloom.stateBuckets"
DEFAULT_BUCKETS = 8
# Writing up to this many files per task is cheaper than repartitioning by bucket.
_FILES_PER_TASK = 32


@dataclass(frozen=True)
class IncrementalRun:
    """A `replay` applied to the given `buckets` of a `draft` version, or to all buckets if None.

    `roster` is a checksum of the receiver tokens, used to detect changes to them.
    """

    draft: DraftVersion
    replay: Replay
    buckets: Collection[int] | None
    roster: int

    @classmethod
    def of(
        cls,
        draft: DraftVersion,
        raw: DataFrame,
        site: Site,
        initial: Callable[[], State] | None,
    ) -> IncrementalRun:
        """Replay the deliveries past the draft's `last_seq` high-water mark.

        Before the first version, the state is `initial()`, or empty if `initial` is None. Routes
        are dropped when their receiver is removed. A new receiver's stored routes are added unless
        the state was initialized empty.
        """
        version = draft.so_far
        if "last_seq" in version.marks:
            raw = raw.where(f"seq > {version.marks['last_seq']} OR seq IS NULL")
        if "removed_receivers" in version.tables:
            removed = version.read("removed_receivers")
            site = replace(
                site, receivers=site.receivers.join(removed, "token", "anti")
            )
        is_initialized = "routes" in version.tables
        feed, token_checksum, prior_state = together(
            version.spark,
            lambda: Feed.of(raw, site.receivers),
            lambda: site.receivers.selectExpr(
                "coalesce(bit_xor(xxhash64(token)), 0)"
            ).first()[0],
            lambda: initial() if initial and not is_initialized else None,
        )
        buckets = None
        if is_initialized and token_checksum == version.marks["roster"]:
            buckets = _find_affected_buckets(version, feed)
            prior_state = _read_live_state(version, buckets)
        elif is_initialized:
            prior_state = _read_live_state(version, None)
            routes = prior_state.routes
            if initial:
                new_routes = site.routes.join(version.read("tokens"), "token", "anti")
                routes = routes.unionByName(new_routes)
            prior_state = replace(
                prior_state, routes=lookup(routes, site.receivers, "token", "semi")
            )
        return cls(draft, Replay(feed, site, prior_state), buckets, token_checksum)

    def write(self, keep_history: bool = True) -> None:
        """Write the state after the replay and record its deliveries as processed.

        If `keep_history` is False, closed incidents and ended episodes are dropped.
        """
        draft, replay = self.draft, self.replay
        if "buckets" not in draft.so_far.marks:
            draft.mark(
                buckets=int(
                    replay.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
                )
            )
        routes = replay.routing.routes.selectExpr("*", "false AS settled")
        together(
            replay.spark,
            lambda: self._write_incidents_and_alerts(keep_history),
            lambda: draft.update(
                "routes", with_bucket(routes, draft.so_far), self.buckets
            ),
            lambda: draft.append("quarantine", replay.feed.rejected),
            lambda: draft.append("seen", replay.feed.screened.select("seq").dropna()),
            self._write_tokens,
        )
        if replay.feed.last_seq is not None:
            draft.mark(last_seq=replay.feed.last_seq)

    def _write_incidents_and_alerts(self, keep_history: bool) -> None:
        """Write incidents and alerts, marking rows that no later delivery needs as `settled`.

        These are closed incidents, their episodes, and ended episodes. An ended episode of an
        unclosed incident stays live until a revision adds its datacenter to the incident's tags.
        """

        def update_table(name: str, df: DataFrame) -> DataFrame:
            retained = df if keep_history else df.where("NOT settled")
            version = self.draft.so_far
            return self.draft.update(
                name,
                with_bucket(retained, version),
                self.buckets,
                should_repartition(version),
            )

        live_incidents = update_table(
            "incidents", self.replay.incidents.selectExpr("*", "closed AS settled")
        )
        unclosed = live_incidents.selectExpr(
            INCIDENT_STRUCT, "tags", "true AS unclosed"
        )
        untagged_expr = (
            "datacenter IS NOT NULL AND array_contains(tags, datacenter) IS NOT TRUE"
        )
        # Episodes of closed incidents are most of the table; a Bloom filter lets them skip the join.
        episodes = self.replay.alerts.selectExpr("*", INCIDENT_STRUCT)
        # Hashing ignores nulls, so the flag separates stored and new incidents with the same number.
        key_expr = "struct(incident, incident.incident_id IS NULL)"
        candidates, closed_episodes = BloomFilter.of(unclosed, key_expr).split(episodes)
        joined = lookup(candidates, unclosed, "incident", "left")
        alerts = joined.unionByName(closed_episodes, allowMissingColumns=True)
        settled_expr = (
            f"unclosed IS NULL OR NOT ({IS_ACTIVE} OR {untagged_expr}) AS settled"
        )
        update_table("alerts", alerts.selectExpr(*ALERT_COLUMNS, settled_expr))

    def _write_tokens(self) -> None:
        if self.roster != self.draft.so_far.marks.get("roster"):
            self.draft.replace("tokens", self.replay.site.receivers.select("token"))
            self.draft.mark(roster=self.roster)


def with_bucket(df: DataFrame, version: Version) -> DataFrame:
    """Add a `bucket` column by hashing each row's incident key."""
    bucket_expr = (
        f"pmod(hash(incident_id, incident_seq), {version.marks['buckets']}) AS bucket"
    )
    return df.selectExpr("*", bucket_expr)


def should_repartition(version: Version) -> bool:
    """Return whether the state has enough buckets to justify repartitioning before a write."""
    return version.marks["buckets"] > _FILES_PER_TASK


def find_unprocessed_deliveries(
    version: Version, raw: DataFrame, *tracking_tables: str
) -> DataFrame:
    """Return the `seq` of each delivery not recorded in `seen` or any of `tracking_tables`."""
    unprocessed = raw.select("seq").distinct()
    for name in version.tables.keys() & {"seen", *tracking_tables}:
        unprocessed = unprocessed.join(version.read(name), "seq", "anti")
    return unprocessed


def _read_live_state(version: Version, buckets: Collection[int] | None) -> State:
    return State(
        *(version.live(name, buckets) for name in ("alerts", "incidents", "routes"))
    )


def _find_affected_buckets(version: Version, feed: Feed) -> set[int]:
    """Return the buckets of incidents that the feed's routes target or its snapshots may sweep."""
    headers = feed.accepted.selectExpr(
        *ROUTE_KEY, "kind", "array_distinct(alerts.alertname) AS names"
    )
    route_keys = explode_snapshots(headers).select(*ROUTE_KEY).distinct()
    snapshot_sources = (
        feed.accepted.where("kind = 'snapshot'").select("external_url").distinct()
    )
    active_alerts = with_bucket(version.live("alerts").where(IS_ACTIVE), version)
    source_buckets = active_alerts.select("external_url", "bucket")
    route_buckets = (
        with_bucket(version.live("routes"), version)
        .join(route_keys, ROUTE_KEY)
        .select("bucket")
    )
    sweep_buckets = (
        source_buckets.distinct()
        .join(snapshot_sources, "external_url")
        .select("bucket")
    )
    return {
        row.bucket for row in route_buckets.union(sweep_buckets).distinct().collect()
    }
