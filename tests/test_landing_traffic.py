"""Landing a stored log must split it into files for parallel parsing, without shuffling bodies."""

from alertloom.sources import landing
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput
from alertloom.streaming.backfill import land_wave
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_new_wave_lands_in_small_files_without_shuffle(
    spark, site, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(landing, "FILE_ROWS", 10)
    for i in range(100):
        site.webhook(alert(description=make_incompressible_text(i, 10_000)))
    deliveries = Tables(spark, site.write()).read("deliveries")
    output = JobOutput(spark, None, "waves")
    land_wave(deliveries, "seq <= 50", output)
    assert (
        measure_io(spark, lambda: land_wave(deliveries, "seq > 50", output)).shuffled
        < 10_000
    )
    inbox = spark.read.option("recursiveFileLookup", True).parquet(output.path("inbox"))
    assert (inbox.count(), len(inbox.inputFiles())) == (100, 10)
