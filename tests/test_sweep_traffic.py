"""Tests that numbering snapshots does not restage an already materialized feed."""

from alertloom.lifecycle.sweeps import count_snapshots
from alertloom.sources.workspace import stage
from tests.traffic import make_incompressible_text, measure_io


def test_stored_headers_are_written_once(spark):
    rows = [
        (seq, "source", "snapshot", make_incompressible_text(seq, 10_000))
        for seq in range(100)
    ]
    schema = "seq bigint, external_url string, kind string, token string"
    headers_df = stage(spark.createDataFrame(rows, schema))
    assert (
        measure_io(spark, lambda: count_snapshots(headers_df, stored=True)).written
        < 800_000
    )
