"""Feed validation must not shuffle delivery bodies, and staged text must be well compressed."""

import pyarrow.parquet as pq
import pytest

from alertloom.sources import deliveries
from alertloom.sources.deliveries import validate_and_dedupe
from alertloom.sources.receivers import current_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage
from tests.compare import collect_values
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_validation_shuffles_little_more_than_duplicates(spark, site, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for i in range(100):
        site.webhook(alert(description=make_incompressible_text(i, 10_000)))
    site.add("deliveries", **site.rows["deliveries"][0])
    data_dir = site.write()
    raw_df = Tables(spark, data_dir).read("deliveries")
    receivers = current_receivers(spark, data_dir)
    assert (
        measure_io(
            spark, lambda: stage(validate_and_dedupe(raw_df, receivers))
        ).shuffled
        < 100_000
    )


@pytest.mark.parametrize("room", [0, deliveries.BROADCAST_BYTES])
def test_deliveries_are_deduplicated_with_either_join_strategy(
    spark, site, monkeypatch, room
):
    monkeypatch.setattr(deliveries, "BROADCAST_BYTES", room)
    site.webhook(alert())
    site.webhook(alert(), token="e" * 64)
    site.add("deliveries", **site.rows["deliveries"][0])
    # Synthetic malformed records.
    for line in ("cut", "cut", "torn"):
        site.add("deliveries", body=line)
    data_dir = site.write()
    receivers = current_receivers(spark, data_dir)
    validated_df = stage(
        validate_and_dedupe(
            Tables(spark, data_dir).deliveries, receivers.union(receivers)
        )
    )
    with_seq_df = validated_df.where("seq IS NOT NULL")
    assert collect_values(with_seq_df, "seq", "reason") == [
        (1, None),
        (2, "unknown_receiver"),
    ]
    assert sorted(row.body for row in validated_df.where("seq IS NULL").collect()) == [
        "cut",
        "torn",
    ]


@pytest.mark.parametrize(
    ("column", "codec"), [("string(id)", "ZSTD"), ("id", "SNAPPY")]
)
def test_stage_uses_zstd_only_for_tables_with_strings(spark, column, codec):
    [file] = stage(
        spark.range(9, numPartitions=1).selectExpr(f"{column} AS value")
    ).inputFiles()
    metadata = pq.read_metadata(file.removeprefix("file:"))
    assert metadata.row_group(0).column(0).compression == codec
