import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")
