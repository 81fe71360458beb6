"""Test that the pipeline releases unused native memory left over from planning its many jobs."""

import threading

import pytest

import corpus_pipeline
from alertloom import memory


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("toxicity", "drop_toxic"),
        ("line_dedup", "drop_repeated_lines"),
        ("near_duplicates", "drop_near_duplicates"),
        ("decontamination", "drop_contaminated"),
    ],
)
def test_stages_release_memory_while_running(
    spark, corpus_dir, monkeypatch, name, operator
):
    trim_event = threading.Event()

    def wait_for_release(docs, *_):
        assert trim_event.wait(30)
        return docs

    monkeypatch.setattr(memory, "trim_native_memory", lambda _: trim_event.set())
    monkeypatch.setattr(corpus_pipeline, operator, wait_for_release)
    dict(corpus_pipeline.STAGES)[name](
        spark, spark.sql("SELECT '' AS text"), corpus_dir
    )


def test_memory_release_runs_periodically_and_stops_on_exception(spark, monkeypatch):
    trim_calls = threading.Semaphore(0)
    monkeypatch.setattr(memory, "trim_native_memory", lambda _: trim_calls.release())
    with pytest.raises(KeyError), memory.releasing_memory(spark, seconds=0.01):
        assert all(trim_calls.acquire(timeout=30) for _ in range(3))
        raise KeyError
    assert "release-memory" not in [thread.name for thread in threading.enumerate()]


def test_jvm_accepts_trim_command(spark):
    assert memory.trim_native_memory(spark)
