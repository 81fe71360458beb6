"""Apply a feed to a state in one batch, equivalent to processing its deliveries sequentially."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from alertloom.functions.status import IS_ACTIVE
from alertloom.lifecycle.changes import build_episode_writes, aggregate_incident_changes
from alertloom.lifecycle.episodes import History, track_episodes
from alertloom.lifecycle.feed import Feed
from alertloom.lifecycle.incidents import build_new_incidents, update_incidents
from alertloom.lifecycle.revisions import gained_tags, build_revisions, throttle_bumps
from alertloom.lifecycle.routing import HEADER_COLUMNS, Routing, explode_snapshots
from alertloom.lifecycle.state import INCIDENT_STRUCT, Site, State
from alertloom.lifecycle.sweeps import SweepIndex, count_snapshots
from alertloom.operators.bloom import BloomFilter
from alertloom.operators.lookups import lookup
from alertloom.session import together
from alertloom.sources.workspace import stage


@dataclass(frozen=True)
class Replay:
    """The result of applying `feed` to the `before` state, or to an empty site if that is None.

    Properties are evaluated lazily, so a job only computes what it reads. Evaluate shared
    dependencies before accessing properties from multiple threads, or they are computed twice.

    `only` is a SQL predicate on `incident_id` and `incident_seq` that restricts the episodes,
    revisions and incidents. It is equivalent to a filter on those results, which Spark could not
    push down through the staged tables. The whole feed is still routed and all snapshots apply.
    """

    feed: Feed
    site: Site
    before: State | None = None
    only: str | None = None

    @classmethod
    def of(
        cls,
        raw_deliveries: DataFrame,
        site: Site,
        load_state: Callable[[], State] | None = None,
        texts: bool = True,
    ) -> Replay:
        """Replay raw deliveries onto the state returned by `load_state`, or onto an empty site.

        If `texts` is False (see `Feed.of`), only routing and episode statuses are available.
        """
        feed, initial_state = together(
            site.receivers.sparkSession,
            lambda: Feed.of(raw_deliveries, site.receivers, texts=texts),
            load_state or (lambda: None),
        )
        return cls(feed, site, initial_state)

    @property
    def spark(self) -> SparkSession:
        return self.feed.screened.sparkSession

    @cached_property
    def routing(self) -> Routing:
        """The incident that each delivery is routed to."""
        if self.feed.most_snapshots:
            headers = explode_snapshots(self._counted.drop("external_url"))
        else:
            headers = self.feed.accepted.select(*HEADER_COLUMNS)
        return Routing(stage(Routing.of(headers, self.before, self.feed.busiest).rows))

    @cached_property
    def history(self) -> History:
        """The change history of stored active episodes and newly opened ones."""
        sweeps = None
        stored_episodes = None
        max_rows_per_key = self.feed.busiest
        if self.feed.most_snapshots:
            sweeps = SweepIndex(self._counted, self.feed.most_snapshots)
        if self.before:
            stored_episodes = self._stored_active("semi")
            active_counts = (
                self.before.alerts.where(IS_ACTIVE)
                .groupBy("incident_id", "incident_seq")
                .count()
            )
            max_rows_per_key += active_counts.selectExpr(
                "coalesce(max(count), 0)"
            ).first()[0]
        observations = self._followed.observations(self._deliveries)
        history = track_episodes(
            observations,
            stored_episodes,
            sweeps,
            self.routing.closings,
            max_rows_per_key,
            keep_steps=True,
        )
        return History(history.steps, stage(history.episodes))

    @cached_property
    def unclosed(self) -> DataFrame:
        """The incidents that the feed can change, in their pre-feed or newly opened state."""
        openings = self.routing.openings.select("seq", "prior")
        # Few deliveries open an incident, so prefilter to avoid shuffling the rest in the join.
        candidates, _ = BloomFilter.of(openings, "seq").split(self.feed.accepted)
        new_incidents = stage(
            build_new_incidents(candidates.join(openings, "seq"), self.site)
        )
        if not self.before:
            return self._narrow(new_incidents)
        return self._narrow(
            self.before.incidents.where("NOT closed").union(new_incidents)
        )

    @cached_property
    def revisions(self) -> DataFrame:
        """One row per delivery and changed incident, with the incident's resulting state."""
        tenures = self.routing.tenures
        if self.before:
            # Sweeps still apply to a deleted incident's episodes, but its thread is never edited.
            deleted_incidents = self.before.incidents.where(
                "deleted_at IS NOT NULL"
            ).selectExpr(INCIDENT_STRUCT)
            tenures = tenures.join(deleted_incidents, "incident", "anti")
        episode_writes, unclosed_incidents = together(
            self.spark, lambda: self._writes, lambda: self.unclosed
        )
        webhooks = self._deliveries.where("kind = 'webhook'")
        changes = aggregate_incident_changes(episode_writes, tenures)
        return stage(
            build_revisions(changes, webhooks, unclosed_incidents, self._most_revisions)
        )

    @cached_property
    def gained_tags(self) -> DataFrame:
        """The tags added by revisions, with the `seq` at which each was first added."""
        stored_episodes = self.before.alerts if self.before else None
        return gained_tags(self.revisions, self._writes, stored_episodes)

    @cached_property
    def bumps(self) -> DataFrame:
        """The revisions that attempt to bump an incident, and whether each bump was accepted."""
        return throttle_bumps(self.revisions, self.unclosed, self._most_revisions)

    @property
    def alerts(self) -> DataFrame:
        """All episodes after the last delivery. Previously ended episodes are not shuffled."""
        if not self.before:
            return self.history.alerts
        immutable_episodes = self._stored_active("anti").drop("incident")
        ended_episodes = self._narrow(self.before.alerts.where(f"NOT {IS_ACTIVE}"))
        return ended_episodes.union(immutable_episodes).union(self.history.alerts)

    @property
    def incidents(self) -> DataFrame:
        """All incidents after the last delivery. Previously closed incidents are not shuffled."""
        revisions = self.revisions
        closings = self.routing.closings
        updated_incidents = update_incidents(
            self.unclosed,
            revisions,
            self.gained_tags,
            self.bumps,
            closings,
            self.site.settings,
        )
        if not self.before:
            return updated_incidents
        return self._narrow(self.before.incidents.where("closed")).union(
            updated_incidents
        )

    @property
    def _most_revisions(self) -> int:
        """Upper bound on the number of deliveries that change a single incident.

        Multiple tokens can only affect the same incident through stored routes or sweeps.
        """
        if self.before or self.feed.most_snapshots:
            return self.feed.count
        return min(self.feed.count, self.feed.busiest)

    @property
    def _followed(self) -> Routing:
        """The routing filtered to the incidents that match `only`."""
        routing_rows = self.routing.rows
        return Routing(
            self._narrow(routing_rows.select("*", "incident.*")).select(
                *routing_rows.columns
            )
        )

    @cached_property
    def _deliveries(self) -> DataFrame:
        """Accepted deliveries, prefiltered to incidents matching `only` (with false positives)."""
        if not self.only:
            return self.feed.accepted
        candidates, _ = BloomFilter.of(self._followed.rows, "seq").split(
            self.feed.accepted
        )
        return candidates

    @cached_property
    def _counted(self) -> DataFrame:
        alert_names_expr = "array_distinct(alerts.alertname) AS names"
        headers = self.feed.accepted.selectExpr(
            *HEADER_COLUMNS, "external_url", alert_names_expr
        )
        return count_snapshots(headers, self.feed.busiest, stored=True)

    @cached_property
    def _writes(self) -> DataFrame:
        return build_episode_writes(self.history)

    def _narrow(self, df: DataFrame) -> DataFrame:
        return df.where(self.only) if self.only else df

    def _stored_active(self, join_type: str) -> DataFrame:
        """Return stored active episodes with ("semi") or without ("anti") an unclosed incident."""
        unclosed_incidents = self.before.incidents.where("NOT closed").selectExpr(
            INCIDENT_STRUCT
        )
        active_episodes = self._narrow(self.before.alerts.where(IS_ACTIVE)).selectExpr(
            INCIDENT_STRUCT, "*"
        )
        return lookup(active_episodes, unclosed_incidents, "incident", join_type)
