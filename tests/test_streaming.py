"""Tests that stream results are independent of micro-batch boundaries, duplicates and restarts."""

import json
import random
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from alertloom.lifecycle.state import stored_state
from alertloom.sources.landing import stream_landed
from alertloom.sources.receivers import current_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.streaming import intake, lifecycle, monitors
from alertloom.streaming.sinks import KeyedTable
from tests.compare import assert_matches_statement, assert_same_rows, collect_values
from tests.sequential import SequentialModel
from tests.sites import OTHER_TOKEN, alert, at, random_site


class StreamHarness:
    """Writes selected feed rows to a landing directory and runs streaming queries over it."""

    def __init__(self, spark, data_dir, base_dir):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.feed = pq.read_table(f"{data_dir}/deliveries.parquet")
        self.folder.mkdir()

    def land(self, row_indices):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(self.feed.take(list(row_indices)), self.folder.parent / filename)
        (self.folder.parent / filename).rename(self.folder / filename)

    def run(self, writer):
        raw_df = stream_landed(self.spark, str(self.folder), max_files=1)
        writer(raw_df, self.output).trigger(
            availableNow=True
        ).start().awaitTermination()
        return Version.latest(self.spark, self.output)

    @contextmanager
    def following(self, writer):
        """Keep one query running, processing all available input before and after the block."""
        raw_df = stream_landed(self.spark, str(self.folder))
        query = (
            writer(raw_df, self.output)
            .trigger(processingTime="200 milliseconds")
            .start()
        )
        try:
            query.processAllAvailable()
            yield
            query.processAllAvailable()
        finally:
            query.stop()

    def crash(self, writer, monkeypatch, published):
        """Fail the next micro-batch just before or just after its version is published."""
        original_publish = DraftVersion.publish

        def inject_failure(draft):
            if published:
                original_publish(draft)
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch:
            patch.setattr(DraftVersion, "publish", inject_failure)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                self.run(writer)


@pytest.mark.parametrize(
    ("job", "writer", "read"),
    [
        (intake.stream_deliveries, intake.deliveries_writer, intake.read_verdicts),
        (monitors.stream_alert_rates, monitors.rates_writer, monitors.RATES.read),
        (monitors.stream_fire_resolve, monitors.pairs_writer, monitors.PAIRS.read),
        (monitors.stream_source_state, monitors.sources_writer, monitors.read_sources),
        (monitors.stream_webhook_bursts, monitors.bursts_writer, monitors.read_bursts),
    ],
)
def test_stream_handles_out_of_order_input_duplicates_and_crashes(
    spark, unruly_dir, tmp_path, monkeypatch, job, writer, read
):
    if writer in (intake.deliveries_writer, monitors.bursts_writer):
        writer = partial(
            writer, receivers=partial(current_receivers, spark, unruly_dir)
        )
    harness = StreamHarness(spark, unruly_dir, tmp_path)
    row_indices = random.Random(0).sample(range(len(harness.feed)), len(harness.feed))
    harness.land(row_indices[:60])
    harness.crash(writer, monkeypatch, published=False)
    harness.run(writer)
    harness.land(row_indices[40:200])
    harness.crash(writer, monkeypatch, published=True)
    harness.land(row_indices[150:])
    harness.land(row_indices[:100])
    version = harness.run(writer)
    assert version.number == 4
    assert_matches_statement(read(version), job, unruly_dir)


def test_late_webhook_merges_two_sessions_into_a_burst(spark, site, tmp_path):
    for minute in (0, 5, 25, 30, 15):
        site.webhook(alert(), alert(), minute=minute)
    harness = StreamHarness(spark, data_dir := site.write(), tmp_path)
    writer = partial(
        monitors.bursts_writer, receivers=partial(current_receivers, spark, data_dir)
    )
    harness.land(range(4))
    assert monitors.read_bursts(harness.run(writer)).isEmpty()
    harness.land([4])
    bursts_df = monitors.read_bursts(harness.run(writer)).drop("token")
    assert collect_values(bursts_df, *bursts_df.columns) == [(at(0), at(30), 5, 10)]


def test_lifecycle_stream_matches_sequential_model(spark, data_dir):
    assert_same_rows(
        lifecycle.stream_lifecycle(spark, data_dir), SequentialModel(data_dir).alerts
    )


def test_late_and_duplicate_deliveries_are_deferred(spark, site, tmp_path, monkeypatch):
    site.incident()
    duplicate_seq = site.webhook(alert())
    late_seq = site.webhook(alert("late"))
    site.webhook(alert(status="resolved"))
    rejected_seq = site.webhook(token=None)
    site.webhook(alert("next"))
    tables = Tables(spark, site.write())
    writer = partial(
        lifecycle.lifecycle_writer,
        site=partial(lifecycle.current_site, spark, tables.data_dir),
        initial=lambda: stored_state(tables),
    )
    harness = StreamHarness(spark, tables.data_dir, tmp_path)
    harness.land([0, 2])
    harness.crash(writer, monkeypatch, published=True)
    harness.land([0, 1, 3, 4])
    version = harness.run(writer)
    episodes = collect_values(version.read("alerts"), "identifier", "status")
    assert episodes == [("host", "resolved"), ("next", "firing")]
    assert collect_values(version.read("set_aside"), "seq") == [duplicate_seq, late_seq]
    assert collect_values(version.read("quarantine"), "seq") == [rejected_seq]


def test_bumps_stream_evicts_closed_incidents_from_state(spark, data_dir, tmp_path):
    expected = SequentialModel(data_dir, ("webhook", "control"), stored=False)
    bumps_df = lifecycle.stream_bumps(spark, data_dir, str(tmp_path))
    assert_same_rows(bumps_df, [row for row in expected.bumps if row["bumped"]])

    version = Version.latest(spark, str(tmp_path))
    open_seqs = {
        row["incident_seq"] for row in expected.incident_rows if not row["closed"]
    }
    assert set(collect_values(version.read("incidents"), "incident_seq")) == open_seqs
    assert set(collect_values(version.read("alerts"), "incident_seq")) <= open_seqs
    assert set(collect_values(version.read("tallies"), "incident_seq")) <= open_seqs


def test_interrupted_backfill_resumes(spark, unruly_dir, tmp_path, monkeypatch):
    job = monitors.stream_alert_rates
    original_publish = DraftVersion.publish

    def publish_only_once(draft):
        if draft.base.number:
            raise OSError("lost the cluster")
        original_publish(draft)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DraftVersion, "publish", publish_only_once)
        job(spark, unruly_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_statement(job(spark, unruly_dir, str(tmp_path)), job, unruly_dir)
        assert Version.latest(spark, str(tmp_path)).number == 3


@pytest.mark.parametrize(
    "job",
    [
        intake.stream_deliveries,
        monitors.stream_alert_rates,
        monitors.stream_fire_resolve,
        monitors.stream_source_state,
        monitors.stream_webhook_bursts,
    ],
)
def test_backfill_ingests_deliveries_added_since_last_run(spark, tmp_path, job):
    site = random_site(tmp_path / "site", seed=2, deliveries=120)
    all_deliveries = site.rows["deliveries"]
    site.rows["deliveries"] = [
        row for row in all_deliveries if row["seq"] < 60 and row["seq"] % 7
    ]
    job(spark, site.write(), str(tmp_path / "output"))
    site.rows["deliveries"] = all_deliveries
    assert_matches_statement(
        job(spark, site.write(), str(tmp_path / "output")), job, site.write()
    )


def test_state_partition_count_is_configurable(spark, unruly_dir, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", None)
    monitors.stream_source_state(spark, unruly_dir, str(tmp_path), state_partitions=3)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_running_stream_picks_up_new_receiver(spark, site, tmp_path):
    site.webhook(token=OTHER_TOKEN)
    site.webhook(token=OTHER_TOKEN)
    new_receiver = site.receivers.pop(OTHER_TOKEN)
    harness = StreamHarness(spark, data_dir := site.write(), tmp_path)
    load_receivers = partial(current_receivers, spark, data_dir)
    harness.land([0])
    with harness.following(partial(intake.deliveries_writer, receivers=load_receivers)):
        site.receivers[OTHER_TOKEN] = new_receiver
        site.write()
        harness.land([0, 1])
    verdicts_df = intake.read_verdicts(Version.latest(spark, harness.output))
    assert collect_values(verdicts_df, "seq", "verdict") == [
        (1, "unknown_receiver"),
        (2, "accepted"),
    ]


@pytest.mark.parametrize("kept", ["accepted", "seen"])
def test_truncated_lines_are_quarantined_without_failing_stream(
    spark, site, tmp_path, kept
):
    site.webhook(alert())
    site.webhook(alert("next"))
    data_dir = site.write()
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    writer, load_config = {
        "accepted": (intake.deliveries_writer, current_receivers),
        "seen": (lifecycle.lifecycle_writer, lifecycle.current_site),
    }[kept]
    landing_dir.mkdir()
    for row in site.rows["deliveries"]:
        line = json.dumps(row | {"received_at": row["received_at"].isoformat()})
        # Deliberately truncate two lines in each file.
        (landing_dir / f"{row['seq']}.json").write_text(
            f"{line[:20]}\n{line}\n{line[:-9]}"
        )
    raw_df = stream_landed(spark, str(landing_dir), "json")
    query = (
        writer(raw_df, output_dir, partial(load_config, spark, data_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = Version.latest(spark, output_dir)
    assert collect_values(version.read(kept), "seq") == [1, 2]
    assert (
        collect_values(version.read("quarantine"), "seq", "reason")
        == [(None, "unreadable_line")] * 4
    )


def test_keyed_table_is_compacted(spark, tmp_path):
    table = KeyedTable("latest", ["id"], compact_after=2)
    for i in range(4):
        draft = DraftVersion(Version.latest(spark, str(tmp_path)))
        table.upsert(spark.range(i, 4).selectExpr("id", f"{i} AS writer"), draft)
        version = draft.publish()
        assert len(version.folders("latest")) <= 2
    assert collect_values(table.read(version), "id", "writer") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
