"""Operations on a saved state directory: incremental updates, repairs and deletion syncs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.lifecycle.deletions import apply_deletions
from alertloom.lifecycle.saved import IncrementalRun, find_unprocessed_deliveries
from alertloom.lifecycle.state import ALERT_COLUMNS, EPISODE_ID, Site, stored_state
from alertloom.operators.timeline import LONG_MAX, LONG_MIN
from alertloom.session import together
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import dedupe_deliveries
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import scratch, stage


@dataclass(frozen=True)
class StateStore:
    """Versioned state at `path`, updated from the site's current `tables` and delivery log.

    Each method publishes one new version, or returns the latest if there is nothing to do.
    """

    tables: Tables
    path: str
    settings: Settings = DEFAULTS

    def advance(self, through_seq: int | None = None) -> Version:
        """Apply the deliveries after the last processed `seq`, up to and including `through_seq`.

        The first run starts from the stored tables. Late-arriving deliveries are written to
        `set_aside` for `repair` to backfill.
        """
        spark, draft = self.tables.spark, self._draft()
        with scratch(spark):
            run, has_late_deliveries = together(
                spark,
                lambda: self._run(
                    draft, LONG_MAX if through_seq is None else through_seq
                ),
                lambda: self._set_aside_stragglers(draft),
            )
            if run.replay.feed.count or not draft.base.number:
                run.write()
            elif not has_late_deliveries:
                return draft.base
        return draft.publish()

    def sync(self) -> Version:
        """Propagate the site's deletions to the state. See `apply_deletions`."""
        draft = self._draft()
        with scratch(self.tables.spark):
            if not apply_deletions(draft, self.tables):
                return draft.base
        draft.mark(syncs=[*draft.base.marks.get("syncs", []), _last_seq(draft.base)])
        return draft.publish()

    def repair(self) -> Version:
        """Backfill all unprocessed deliveries at their correct position in `seq` order.

        The feed is replayed from the last version before the earliest of them, so the log must
        still contain all deliveries since then. If there is no such version, the replay starts
        from the current stored tables. Deletions are reapplied at their original sync points.
        The `corrections` table records the resulting episode changes.
        """
        draft = self._draft()
        delivery_log = self.tables.read("deliveries")
        latest_version = draft.base
        first_unprocessed_seq = (
            find_unprocessed_deliveries(latest_version, delivery_log)
            .select(F.min("seq"))
            .first()[0]
        )
        if first_unprocessed_seq is None:
            return latest_version
        restore_version = next(
            v
            for v in latest_version.lineage()
            if _last_seq(v) < first_unprocessed_seq or not v.number
        )
        if latest_version.number:
            applied_seqs = latest_version.read("seen").where(
                F.col("seq") > _last_seq(restore_version)
            )
            if not applied_seqs.join(delivery_log, "seq", "anti").isEmpty():
                raise LookupError(
                    f"the log lacks deliveries applied since version {restore_version.number}"
                )

        draft.rewind(restore_version)
        sync_seqs = latest_version.marks.get("syncs", [])
        with scratch(self.tables.spark):
            for through_seq in sync_seqs[len(restore_version.marks.get("syncs", [])) :]:
                self._run(draft, through_seq).write()
                apply_deletions(draft, self.tables)
            self._run(draft, LONG_MAX).write()
        new_alerts = draft.so_far.read("alerts")
        old_alerts = (
            latest_version.read("alerts")
            if latest_version.number
            else new_alerts.limit(0)
        )
        draft.replace("corrections", corrections(old_alerts, new_alerts))
        draft.mark(syncs=sync_seqs)
        return draft.publish()

    def _draft(self) -> DraftVersion:
        return DraftVersion(Version.latest(self.tables.spark, self.path))

    def _run(self, draft: DraftVersion, through_seq: int) -> IncrementalRun:
        raw_deliveries = self.tables.deliveries.where(F.col("seq") <= through_seq)
        site = Site.of(self.tables, self.settings)
        return IncrementalRun.of(
            draft,
            raw_deliveries,
            site,
            lambda: stored_state(self.tables, self.settings),
        )

    def _set_aside_stragglers(self, draft: DraftVersion) -> bool:
        """Append new late-arriving deliveries to `set_aside` and return whether there were any.

        Only the `seq` column is read unless late deliveries are found.
        """
        if not draft.base.number:
            return False
        past_deliveries = self.tables.read("deliveries").where(
            F.col("seq") <= _last_seq(draft.base)
        )
        late_seqs = stage(
            find_unprocessed_deliveries(draft.base, past_deliveries, "set_aside")
        )
        if late_seqs.isEmpty():
            return False
        draft.append(
            "set_aside",
            dedupe_deliveries(past_deliveries.join(late_seqs, "seq", "semi")),
        )
        return True


def corrections(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Return the episodes that were `added`, `withdrawn` or `changed`, with their new values."""

    def to_key_value(alerts: DataFrame, value_alias: str) -> DataFrame:
        value_columns = [column for column in ALERT_COLUMNS if column not in EPISODE_ID]
        return alerts.select(
            F.struct(*EPISODE_ID).alias("episode"),
            F.struct(*value_columns).alias(value_alias),
        )

    correction_expr = (
        "IF(old IS NULL, 'added', IF(new IS NULL, 'withdrawn', 'changed'))"
    )
    return (
        to_key_value(old_alerts, "old")
        .join(to_key_value(new_alerts, "new"), "episode", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "episode.*",
            f"{correction_expr} AS correction",
            "old.status AS old_status",
            "new.*",
        )
    )


def _last_seq(version: Version) -> int:
    return version.marks.get("last_seq", LONG_MIN)
