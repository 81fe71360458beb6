"""Tests that streams deduplicate without shuffling every payload or the full ingested history."""

from functools import partial

import pytest

from alertloom.sources.deliveries import dedupe_landed
from alertloom.sources.receivers import current_receivers
from alertloom.streaming.intake import deliveries_writer, read_verdicts
from tests.compare import collect_values
from tests.sites import alert
from tests.test_streaming import StreamHarness
from tests.traffic import make_incompressible_text, measure_io


@pytest.fixture
def writer(spark, site, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return partial(
        deliveries_writer, receivers=partial(current_receivers, spark, str(site.folder))
    )


def test_only_duplicate_payloads_are_shuffled(spark, site, tmp_path, writer):
    for i in range(100):
        site.webhook(alert(description=make_incompressible_text(i, 10_000)))
    harness = StreamHarness(spark, site.write(), tmp_path)
    harness.land([0, *range(0, 100, 2)])
    harness.land([50, *range(1, 100, 2)])
    assert measure_io(spark, lambda: harness.run(writer)).shuffled < 100_000
    assert collect_values(harness.run(writer).read("accepted"), "seq") == list(
        range(1, 101)
    )


def test_late_delivery_does_not_shuffle_history(spark, site, tmp_path, writer):
    for _ in range(20_000):
        site.close()
    harness = StreamHarness(spark, site.write(), tmp_path)
    harness.land(range(1, 19_999))
    harness.run(writer)
    harness.land([0, 10_000, 19_999])
    assert measure_io(spark, lambda: harness.run(writer)).shuffled < 20_000
    assert collect_values(read_verdicts(harness.run(writer)), "seq") == list(
        range(1, 20_001)
    )


def test_rejected_rows_are_quarantined_once_across_batches(
    spark, site, tmp_path, writer
):
    # Synthetic malformed payloads and unparseable lines.
    site.deliver("webhook", "{")
    site.deliver("webhook", "[")
    for line in ("cut", None, "torn"):
        site.add("deliveries", body=line)
    harness = StreamHarness(spark, site.write(), tmp_path)
    for row_indices in ([1, 1, 2, 2, 3], [2, 3, 4, 4], [0, 0, 1, 1, 4]):
        harness.land(row_indices)
        version = harness.run(writer)
    expected = [(None, None), (None, "cut"), (None, "torn"), (1, "{"), (2, "[")]
    assert collect_values(version.read("quarantine"), "seq", "body") == expected


def test_stream_resumes_from_stateful_checkpoint(spark, site, tmp_path, writer):
    for _ in range(3):
        site.close()
    harness = StreamHarness(spark, site.write(), tmp_path)
    harness.land([0, 2])
    harness.run(lambda raw_df, output_dir: writer(dedupe_landed(raw_df), output_dir))
    harness.land(range(3))
    assert collect_values(harness.run(writer).read("accepted"), "seq") == [1, 2, 3]
