"""Test that every job handles empty tables and produces a scalable query plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from alertloom.catalog import all_jobs
from alertloom.plans.intake import read_webhooks
from alertloom.reports import lists, rows
from tests.sites import SiteBuilder

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroupsIn"
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    site = SiteBuilder(tmp_path_factory.mktemp("empty"))
    site.rows.clear()
    site.receivers.clear()
    return site.write()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", all_jobs())
def test_empty_tables_and_scalable_plans(spark, empty_dir, plan_of, monkeypatch, name):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    result = all_jobs()[name](spark, empty_dir)
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, "".join([*plans, plan_of(result)]))
    assert result.count() == (name == "alert_volume_rollup")


def test_webhook_body_is_parsed_once(spark, unruly_dir, plan_of):
    assert plan_of(read_webhooks(spark, unruly_dir)).count("StructField(groupKey") == 1


def test_predicate_pushdown_and_column_pruning(spark, unruly_dir, plan_of):
    plan = plan_of(lists.firing_incidents(spark, unruly_dir))
    assert "EqualTo(status,firing)" in plan
    assert "struct<incident_id:bigint,status:string,starts_at:timestamp>" in plan


@pytest.mark.parametrize(
    "job", [rows.alert_report, rows.enrich_links, rows.flag_recently_suppressed]
)
def test_row_reports_do_not_shuffle(spark, unruly_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, unruly_dir))
