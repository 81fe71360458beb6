"""Models must perform well on held-out rows, with no label leakage from those rows."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from alertloom.models.assignment import suggest_assignee_group
from alertloom.models.clusters import cluster_rules
from alertloom.models.forecast import forecast_alert_volume
from alertloom.models.lifetimes import predict_time_to_close, predict_transient_alerts
from alertloom.models.templates import description_templates
from alertloom.settings import DEFAULTS
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_values
from tests.sites import at, random_site


@pytest.fixture
def large_dir(sample_tables):
    return str(sample_tables / "sf0.1")


def run(job, spark, data_dir, output_dir):
    scores = pd.DataFrame(collect_rows(job(spark, data_dir, str(output_dir))))
    return scores, pd.read_parquet(output_dir / "quality").iloc[0]


SCORED_ROWS = {
    predict_transient_alerts: """
        SELECT alert_id, epoch_us(ends_at) - epoch_us(starts_at) <= 600e6 AS transient FROM alerts
        WHERE status = 'resolved' AND starts_at BETWEEN '2026-05-15 00:00:00+00' AND ends_at""",
    predict_time_to_close: """
        SELECT incident_id, (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 AS actual_hours
        FROM incidents
        WHERE closed AND created_at BETWEEN '2026-05-15 00:00:00+00' AND closed_at""",
    suggest_assignee_group: """
        SELECT incident_id, assignee_group_id AS actual_group_id FROM incidents
        WHERE created_at >= '2026-05-15 00:00:00+00'""",
    cluster_rules: """
        SELECT token, alertname, count(*) AS episodes,
            avg((epoch_us(ends_at) - epoch_us(starts_at)) / 1e6) FILTER (timed) AS mean_seconds,
            count(last_suppressed_at) / episodes AS silenced_share,
            count(*) FILTER (status = 'stale') / episodes AS stale_share
        FROM (SELECT *, status = 'resolved' AND ends_at >= starts_at AS timed FROM alerts)
        JOIN incidents USING (incident_id)
        WHERE token IS NOT NULL AND alertname IS NOT NULL
        GROUP BY token, alertname HAVING count(*) FILTER (timed) >= 5""",
}


@pytest.mark.parametrize("job", SCORED_ROWS)
def test_scored_rows_match_reference_sql(spark, unruly_dir, job):
    expected = run_sql(unruly_dir, SCORED_ROWS[job])
    assert expected.num_rows
    assert_same_rows(
        job(spark, unruly_dir).select(expected.column_names), expected.to_pylist()
    )


def test_transient_classifier_meets_auc_threshold(spark, large_dir, tmp_path):
    scores, metrics = run(predict_transient_alerts, spark, large_dir, tmp_path)
    positive, negative = (
        scores.probability[scores.transient == label].values for label in (True, False)
    )
    auc = (np.sign(positive[:, None] - negative).mean() + 1) / 2
    assert len(scores) >= 500 and scores.probability.between(0, 1).all()
    assert auc >= 0.85
    assert metrics.auc == pytest.approx(auc)


def test_time_to_close_beats_median_baseline(spark, large_dir, tmp_path):
    scores, metrics = run(predict_time_to_close, spark, large_dir, tmp_path)
    training_median_sql = """
        SELECT median(epoch(closed_at) - epoch(created_at)) / 3600 FROM incidents
        WHERE closed AND closed_at >= created_at AND closed_at < '2026-05-15 00:00:00+00'"""
    median = run_sql(large_dir, training_median_sql)[0][0].as_py()
    error, baseline_error = (
        np.abs(np.log1p(prediction) - np.log1p(scores.actual_hours)).mean()
        for prediction in (scores.predicted_hours, median)
    )
    assert len(scores) >= 500 and (scores.predicted_hours >= 0).all()
    assert error <= 0.9 * baseline_error
    assert [metrics.error, metrics.baseline_error] == pytest.approx(
        [error, baseline_error], rel=1e-3
    )


def test_suggested_groups_meet_accuracy_threshold(spark, large_dir, tmp_path):
    scores, metrics = run(suggest_assignee_group, spark, large_dir, tmp_path)
    assert (
        scores.suggested_group_id.notna().all()
        and scores.confidence.between(0, 1).all()
    )
    assigned = scores.dropna()
    accuracy = (assigned.actual_group_id == assigned.suggested_group_id).mean()
    assert len(assigned) >= 500 and accuracy >= 0.75
    assert metrics.accuracy == pytest.approx(accuracy)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir, tmp_path):
    forecasts, metrics = run(forecast_alert_volume, spark, large_dir, tmp_path)
    daily_counts_sql = """
        SELECT datacenter, (starts_at AT TIME ZONE 'UTC')::DATE, count(*)
        FROM alerts GROUP BY ALL"""
    counts = {
        (dc, day): n
        for dc, day, n in map(
            dict.values, run_sql(large_dir, daily_counts_sql).to_pylist()
        )
    }
    week_start = date(2026, 6, 10)
    baseline = [
        counts.get(
            (
                row.datacenter,
                week_start + timedelta((row.alert_date - week_start).days % 7),
            ),
            0,
        )
        for row in forecasts.itertuples()
    ]
    assert list(forecasts.actual) == [
        counts.get(key, 0) for key in zip(forecasts.datacenter, forecasts.alert_date)
    ]
    assert set(forecasts.groupby("datacenter").size()) == {14}
    errors = [
        ((forecasts.actual - prediction) ** 2).sum()
        for prediction in (forecasts.forecast, baseline)
    ]
    assert errors[0] < errors[1]
    assert [metrics.error, metrics.baseline_error] == pytest.approx(errors)


def test_forecast_trains_on_history_older_than_one_year(spark, site):
    for _ in range(1000):
        site.episode(datacenter="east", starts_at=at(days=-400))
    assert (
        max(
            row["forecast"]
            for row in collect_rows(forecast_alert_volume(spark, site.write()))
        )
        > 0
    )


def test_within_cluster_variance_is_low(spark, large_dir, tmp_path):
    rules = pd.DataFrame(collect_rows(cluster_rules(spark, large_dir, str(tmp_path))))
    features = rules[["silenced_share", "stale_share"]].assign(
        volume=np.log(rules.episodes), duration=np.log1p(rules.mean_seconds)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        (features - features.groupby(rules.cluster_no).transform("mean")) ** 2
    ).values.sum()
    assert inertia <= 0.6 * (features**2).values.sum()
    clusters = (
        pd.read_parquet(tmp_path / "clusters").set_index("cluster_no").sort_index()
    )
    assert clusters["size"].to_dict() == rules.cluster_no.value_counts().to_dict()
    assert list(clusters.volume) == pytest.approx(
        list(features.volume.groupby(rules.cluster_no).mean())
    )


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_rules_than_clusters(spark, site, count):
    for incident_id in range(1, count + 1):
        site.incident(incident_id, alertname=f"Rule{incident_id}")
        for minutes in range(5):
            times = {"starts_at": at(), "ends_at": at(minutes * incident_id)}
            site.episode(status="resolved", incident_id=incident_id, **times)
    site.episode(status="stale", last_suppressed_at=at())
    rules = cluster_rules(spark, site.write())
    assert collect_values(rules, "cluster_no") == list(range(count))
    features = collect_values(
        rules, "mean_seconds", "episodes", "silenced_share", "stale_share"
    )
    assert features[0] == (120.0, 6, 1 / 6, 1 / 6)


def test_holdout_labels_do_not_leak(spark, unruly_dir, tmp_path):
    site = random_site(tmp_path / "altered", seed=1)
    for row in site.rows["alerts"]:
        if (
            row["ends_at"]
            and DEFAULTS.train_until <= row["starts_at"] <= row["ends_at"]
        ):
            row["ends_at"] += timedelta(minutes=8)
    for row in site.rows["incidents"]:
        if row["created_at"] >= DEFAULTS.train_until:
            row["assignee_group_id"] = 8
            if row["closed_at"] and row["closed_at"] >= row["created_at"]:
                row["closed_at"] += timedelta(days=9)
    altered_dir = site.write()
    for job, label_col in [
        (predict_transient_alerts, "transient"),
        (predict_time_to_close, "actual_hours"),
        (suggest_assignee_group, "actual_group_id"),
    ]:
        expected = collect_rows(job(spark, unruly_dir).drop(label_col))
        assert expected and all(None not in row.values() for row in expected)
        assert_same_rows(job(spark, altered_dir).drop(label_col), expected)


def test_forecast_does_not_train_on_holdout_period(spark, unruly_dir, tmp_path):
    site = random_site(tmp_path / "cut", seed=1)
    site.rows["alerts"] = [
        row for row in site.rows["alerts"] if row["starts_at"] < at(days=-14)
    ]
    expected = collect_rows(forecast_alert_volume(spark, unruly_dir))
    assert_same_rows(
        forecast_alert_volume(spark, site.write()).drop("actual"), expected
    )


def test_description_templates(spark, site):
    expected = {}
    for n, service in enumerate(["shop", "mail", "wiki"], start=1):
        text = f"{service} on {service}-0{n}.east.example:9100 is {n}.5% over {service} limit"
        expected[site.episode(f"{service}-0{n}", description=text)] = (
            "<*> on <host> is <num>% over <*> limit"
        )
        trace = "crash on 10.0.0.1" + "\n\tat step 7" * 200 * n + "\nlast words"
        expected[site.episode(description=trace)] = (
            "crash on <host>\n\tat step <num>\nlast words"
        )
        expected[site.episode(description=f"{service} down")] = f"{service} down"
    expected[site.episode("db (a)", description="🔥 db (a) 温度 40°C")] = (
        "🔥 <host> 温度 <num>°C"
    )
    expected[site.episode("a", description="a has bad rams")] = "<host> has bad rams"
    expected |= {site.episode(description=text): None for text in (None, "")}
    labelled_df = description_templates(spark, site.write())
    assert dict(collect_values(labelled_df, "alert_id", "template")) == expected


def test_top_templates_cover_most_descriptions(spark, large_dir, tmp_path):
    labelled_df = description_templates(spark, large_dir, str(tmp_path))
    counts = (
        "SELECT count(*) AS n, count(nullif(description, '')) AS described FROM alerts"
    )
    [counts] = run_sql(large_dir, counts).to_pylist()
    templates = pd.read_parquet(tmp_path / "templates")
    assert labelled_df.count() == counts["n"]
    assert templates.episodes.sum() == counts["described"]
    assert templates.episodes.nlargest(20).sum() > 0.95 * counts["described"]
