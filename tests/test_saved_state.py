"""Tests for state versioning, resuming runs and staging locations."""

from types import SimpleNamespace

import pytest

from alertloom.plans.processing import advance_state
from alertloom.session import together
from alertloom.sources.files import HadoopFileSystem
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import scratch, shared_root, stage
from tests.compare import collect_values
from tests.sites import alert


def test_advance_state_is_resumable_idempotent_and_crash_safe(
    spark, site, tmp_path, monkeypatch
):
    site.incident(tags=["east"])
    site.episode("tagged", "resolved", datacenter="east")
    site.episode("untagged", "resolved", datacenter="west")
    site.episode("host")
    malformed_seq = site.deliver("webhook", None)
    last_seq = site.webhook(alert("host", "resolved"))
    data_dir = site.write()
    state_dir = str(tmp_path / "state")

    v1 = advance_state(spark, data_dir, state_dir, through_seq=malformed_seq)
    assert (v1.number, v1.marks["last_seq"]) == (1, malformed_seq)
    assert collect_values(v1.live("alerts"), "identifier") == ["host", "untagged"]
    assert advance_state(spark, data_dir, state_dir, through_seq=malformed_seq) == v1

    def fail_publish(draft):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(DraftVersion, "publish", fail_publish)
        advance_state(spark, data_dir, state_dir)
    assert Version.latest(spark, state_dir) == v1

    v2 = advance_state(spark, data_dir, state_dir)
    assert (v2.number, v2.marks["last_seq"]) == (2, last_seq)
    assert collect_values(v2.read("alerts"), "status") == ["resolved"] * 3
    assert collect_values(v2.read("incidents"), "tags") == [["east", "west"]]
    assert collect_values(v2.read("quarantine"), "seq", "reason") == [
        (malformed_seq, "bad_json")
    ]
    assert v2.live("alerts").isEmpty()
    assert collect_values(v1.read("alerts"), "status") == [
        "firing",
        "resolved",
        "resolved",
    ]


def test_latest_returns_highest_version_number(spark, tmp_path):
    for version_number in range(1, 12):
        DraftVersion(Version.latest(spark, str(tmp_path))).publish()
        assert Version.latest(spark, str(tmp_path)).number == version_number


def test_superseded_lists_directories_unreferenced_by_retained_versions(
    spark, tmp_path
):
    versions = []
    for i in range(3):
        draft = DraftVersion(Version.latest(spark, str(tmp_path)))
        draft.append("log", spark.range(i))
        draft.replace("current", spark.range(i))
        versions.append(draft.publish())
    paths = [f"{tmp_path}/{version.folders('current')[0]}" for version in versions]
    assert [versions[-1].superseded(num_retained) for num_retained in (1, 2, 9)] == [
        paths[:2],
        paths[:1],
        [],
    ]


def test_small_appends_are_compacted(spark, tmp_path):
    dir_counts = []
    for i in range(10):
        draft = DraftVersion(Version.latest(spark, str(tmp_path)), merge_every=3)
        draft.append("numbers", spark.range(i, i + 1))
        draft.update(
            "mixed", spark.range(i, 10).selectExpr("id", f"id = {i} AS settled")
        )
        version = draft.publish()
        assert collect_values(version.read("mixed"), "id") == list(range(10))
        assert collect_values(version.live("mixed"), "id") == list(range(i + 1, 10))
        dir_counts.append(len(version.folders("numbers")))
        assert collect_values(version.read("numbers"), "id") == list(range(i + 1))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    base = Version.latest(spark, str(tmp_path))
    first_draft = DraftVersion(base)
    second_draft = DraftVersion(base)
    first_draft.append("numbers", spark.range(1))
    second_draft.append("numbers", spark.range(5))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert Version.latest(spark, str(tmp_path)).read("numbers").count() == 1


def test_tables_are_staged_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(root in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_removes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch(spark) as scratch_dir:
        [inner_df] = together(spark, lambda: stage(outer_df))
        assert all(
            scratch_dir.removeprefix("file:") in path for path in inner_df.inputFiles()
        )
    assert not HadoopFileSystem(spark, scratch_dir).exists(scratch_dir)
    assert stage(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
