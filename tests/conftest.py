import os
from pathlib import Path

import pytest

from alertloom.operators.timeline import SLICE_ROWS_SETTING
from alertloom.session import build_session
from tests.sites import SiteBuilder, random_site


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with DST, to expose jobs that depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def site(spark, tmp_path):
    return SiteBuilder(tmp_path / "site")


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory):
    return random_site(tmp_path_factory.mktemp("unruly"), seed=1).write()


@pytest.fixture(params=["sample", "unruly"])
def data_dir(request, sample_tables, unruly_dir):
    """Run the test on realistic sample tables and on small tables dense with edge cases."""
    return str(sample_tables / "sf0.01") if request.param == "sample" else unruly_dir


@pytest.fixture
def configure(spark):
    """Set Spark options, or unset them with None, for one test."""
    original_values = {}

    def apply_option(name, value):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        apply_option(name, value)

    yield set_option
    for name, value in original_values.items():
        apply_option(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Treat every key with more than a few rows as a hot key."""
    configure(SLICE_ROWS_SETTING, "5")
