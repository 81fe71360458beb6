"""Test strict JSON parsing. All malformed bodies and tokens are synthetic."""

import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from alertloom.functions.documents import parse_json_objects
from alertloom.functions.times import parse_time
from alertloom.plans import intake
from alertloom.plans.history import resolve_assignees
from alertloom.settings import Settings
from tests.compare import collect_values
from tests.sites import SOURCE, TOKEN, alert, at


def test_parser_requires_single_well_formed_json_object(spark):
    valid = ["{}", ' {"a":"x","other":[1,{"a":2}]}\n', '{"a":null,"corrupt":"no"}']
    invalid = [
        "",
        "null",
        "1",
        '"x"',
        "[]",
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"x"',
        '{"a":"x",}',
    ]
    invalid += ['{"a":"x"} y', '{"a":"x"}}', '{"a":"x"}]', "{},{}"]
    invalid += ['{"a":"x","b":NaN}', '{"a":"\n"}']
    invalid += [
        '{}],"x":[1',
        '{}],"whole":true} junk',
        '{},{"_seal":"0"}]}',
        '{},{}],"x":[1',
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid, None]], "text string"
    )
    parsed = parse_json_objects(df, document=("text", "a string"))
    assert collect_values(parsed.where("document IS NOT NULL"), "text") == sorted(valid)


def test_timestamp_parsing(spark):
    valid = {
        "2026-07-01T00:00:00Z": at(),
        "2026-07-01t00:00:00z": at(),
        "2026-07-01T00:00:00.999999999Z": at(microseconds=999_999),
        "2026-06-30T20:30:00.5-03:30": at(seconds=0.5),
        "2026-06-30T23:59:60.25Z": at(seconds=0.25),
        "2026-07-01T19:00:00+19:00": at(),
        "2026-06-30T00:00:60-23:59": at(),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = ["", "now", "2026-07-01", "2026-07-01T00:00:00", "2026-07-01 00:00:00Z"]
    invalid += ["0001-01-01T00:00:00Z", "2026-02-30T00:00:00Z", "2026-07-01T24:00:00Z"]
    invalid += ["2026-07-01T00:00:00.0123456789Z", "2026-07-01T00:00:00Z\n"]
    invalid += [
        "2026-07-01T00:00:61Z",
        "2026-07-01T00:00:00+24:00",
        "2026-07-01T00:00:00+01:60",
    ]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text string")
    actual = dict(
        collect_values(df.withColumn("time", parse_time("text")), "text", "time")
    )
    assert actual == valid | dict.fromkeys(invalid)


def test_extracts_state_only_when_status_is_an_object(spark, site):
    json_like_strings = ["{odd", '{"state":"active"}', "{}"]
    statuses = [
        {"state": "active", "more": [1]},
        {},
        None,
        "active",
        *json_like_strings,
    ]
    site.webhook(*(alert(status=status) for status in statuses))
    actual = collect_values(intake.flatten_alerts(spark, site.write()), "pos", "status")
    assert actual == list(
        enumerate(["firing", None, None, "firing", *json_like_strings])
    )


def test_all_rejection_reasons(spark, site):
    site.receivers["c" * 64] = {"category_id": 99}
    base_body = {"externalURL": SOURCE}
    expected = {
        site.webhook(token=None): "bad_token",
        site.webhook(token=TOKEN.upper()): "bad_token",
        site.webhook(token=TOKEN + "\n"): "bad_token",
        site.deliver("ping", None, token="d" * 64): "unknown_receiver",
        site.webhook(token="c" * 64): "no_category",
        site.deliver(None, "{}"): "unknown_kind",
        site.deliver("webhook", '{"status":"firing"'): "bad_json",
        site.deliver(
            "webhook", base_body | {"alertname": "Disk", "alerts": []}
        ): "no_alertname",
        site.close(name=None): "no_alertname",
        site.deliver("snapshot", {"externalUrl": SOURCE, "data": []}): "no_source",
        site.deliver("snapshot", base_body | {"alerts": []}): "no_alerts",
        site.deliver(
            "snapshot", base_body | {"data": [{"status": "active"}]}
        ): "no_labels",
        site.webhook(alert(status="active") | {"startsAt": "soon"}): "no_start",
        site.webhook(alert(status="resolved") | {"startsAt": None, "labels": {}}): None,
        site.webhook(name="", source=""): None,
        site.deliver(
            "snapshot", base_body | {"data": [], "alerts": 3, "commonLabels": []}
        ): None,
    }
    result = intake.ingest_deliveries(spark, site.write())
    assert dict(collect_values(result, "seq", "reason")) == expected


def test_ingest_deduplicates_and_is_idempotent(spark, site, tmp_path):
    def make_line(seq, day, body):
        arrival = at(days=day, microseconds=-1).isoformat()
        row = {
            "seq": seq,
            "received_at": arrival,
            "token": TOKEN,
            "kind": "control",
            "body": body,
        }
        return json.dumps(row) + "\n"

    landing_dir = tmp_path / "landed"
    output_dir = tmp_path / "output"
    data_dir = site.write()
    landing_dir.mkdir()
    valid = '{"alertname":"Disk"}'
    (landing_dir / "a.json").write_text(
        make_line(1, 1, valid) * 2 + make_line(2, 1, "oops") + "half a line\n"
    )

    def run_ingest():
        result = intake.ingest_deliveries(
            spark, data_dir, str(output_dir), str(landing_dir)
        )
        return collect_values(result, "seq", "reason")

    first_run = run_ingest()
    assert first_run == [(None, "unreadable_line"), (1, None), (2, "bad_json")]
    assert run_ingest() == first_run
    (landing_dir / "b.json").write_text(make_line(1, 1, valid) + make_line(3, 2, valid))
    assert run_ingest() == [*first_run, (3, None)]
    partitions = sorted(
        path.name for path in (output_dir / "accepted").glob("received_date=*")
    )
    assert partitions == ["received_date=2026-07-01", "received_date=2026-07-02"]
    quarantine = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_values(quarantine, "body") == ["half a line", "oops"]


def test_large_body_is_not_truncated(spark, site):
    site.snapshot(
        *(alert(f"host{n}", description="x" * 500 + str(n)) for n in range(3000))
    )
    alerts = intake.flatten_alerts(spark, site.write())
    assert (
        alerts.where(F.col("description").endswith(F.col("pos").cast("string"))).count()
        == 3000
    )


def test_assignment_can_be_disabled(spark, site):
    site.add("site_users", user_id=1, username="ana")
    site.webhook(topic_assignee="ana")
    result = resolve_assignees(spark, site.write(), Settings(assign_incidents=False))
    assert collect_values(result, "outcome", "assignee_user_id") == [("none", None)]
