"""Landed records must be compressed, and ingested without shuffling their bodies."""

from alertloom.plans.intake import ingest_deliveries
from alertloom.sources.landing import land
from alertloom.sources.tables import Tables
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_ingestion_does_not_shuffle_bodies(spark, site, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for i in range(100):
        site.webhook(alert(description=make_incompressible_text(i, 10_000)))
    site.add("deliveries", **site.rows["deliveries"][0])
    data_dir = site.write()
    landing_dir = str(tmp_path / "landed")
    output_dir = str(tmp_path / "output")
    deliveries = Tables(spark, data_dir).read("deliveries")
    assert (
        measure_io(spark, lambda: land(deliveries, landing_dir, "json")).written
        < 800_000
    )
    io_metrics = measure_io(
        spark, lambda: ingest_deliveries(spark, data_dir, output_dir, landing_dir)
    )
    assert io_metrics.shuffled < 100_000
    assert spark.read.parquet(f"{output_dir}/accepted").count() == 100
