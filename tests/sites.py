"""Builders for small test sites. All tokens, names and malformed bodies are synthetic."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertloom.sources.tables import SCHEMAS

TOKEN = "a" * 64
OTHER_TOKEN = "b" * 64
SOURCE = "https://one.example"
OTHER_SOURCE = "https://two.example"


def at(minutes=0, **kwargs):
    """Return a timestamp at the given offset from the start of the feed."""
    return datetime(2026, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes, **kwargs)


def alert(identifier="host", status="firing", start=0, end=None, name="Disk", **values):
    """Build a raw alert payload. `start` and `end` are minutes from the start of the feed."""
    labels = {
        "alertname": name,
        "id": identifier,
        "datacenter": values.pop("datacenter", None),
    }
    return {
        "status": status,
        "labels": labels | values.pop("labels", {}),
        "startsAt": at(start).isoformat(),
        "endsAt": "0001-01-01T00:00:00Z" if end is None else at(end).isoformat(),
        "generatorURL": values.pop("generator_url", None),
        "annotations": values,
    }


class SiteBuilder:
    """Collects rows and writes them as Parquet tables. Starts with two default receivers."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = defaultdict(list)
        self.receivers = {
            token: {"category_id": 1, "topic_map": {}} for token in (TOKEN, OTHER_TOKEN)
        }
        self.add("categories", category_id=1, category_name="Alerts")

    def add(self, table, **row):
        self.rows[table].append(row)

    def deliver(self, kind, body, minute=0, token=TOKEN):
        seq = len(self.rows["deliveries"]) + 1
        text = json.dumps(body) if isinstance(body, dict) else body
        self.add(
            "deliveries",
            seq=seq,
            received_at=at(minute),
            token=token,
            kind=kind,
            body=text,
        )
        return seq

    def webhook(
        self, *alerts, minute=0, token=TOKEN, name="Disk", source=SOURCE, **envelope
    ):
        body = {
            "status": envelope.pop("status", "firing"),
            "externalURL": source,
            "groupLabels": envelope.pop("group_labels", {"alertname": name}),
            "commonLabels": {
                "alertname": name,
                "datacenter": envelope.pop("datacenter", None),
            },
            "commonAnnotations": envelope,
            "alerts": list(alerts),
        }
        return self.deliver("webhook", body, minute, token)

    def snapshot(self, *alerts, minute=0, token=TOKEN, source=SOURCE):
        data = [
            raw
            | {
                "status": {
                    "state": "active" if raw["status"] == "firing" else raw["status"]
                }
            }
            for raw in alerts
        ]
        return self.deliver(
            "snapshot", {"externalURL": source, "data": data}, minute, token
        )

    def close(self, minute=0, token=TOKEN, name="Disk", action="close"):
        return self.deliver(
            "control", {"alertname": name, "action": action}, minute, token
        )

    def route(self, incident_id, token=TOKEN, name="Disk"):
        self.receivers[token]["topic_map"][name] = incident_id

    def incident(self, incident_id=1, routed=True, **values):
        created_at = values.get("created_at", at(days=-1))
        row = {
            "token": TOKEN,
            "alertname": "Disk",
            "category_id": 1,
            "base_title": "Disk",
        }
        row |= {
            "closed": False,
            "created_at": created_at,
            "bumped_at": created_at,
            **values,
        }
        self.add("incidents", incident_id=incident_id, **row)
        if routed:
            self.route(incident_id, row["token"], row["alertname"])

    def episode(self, identifier="host", status="firing", **values):
        alert_id = len(self.rows["alerts"]) + 1
        row = {"incident_id": 1, "external_url": SOURCE, "starts_at": at(-60), **values}
        self.add(
            "alerts", alert_id=alert_id, identifier=identifier, status=status, **row
        )
        return alert_id

    def write(self):
        """Write all tables as Parquet and return the data directory path."""
        receivers = [
            {
                "row_id": row_id,
                "plugin_name": "alert-intake",
                "store_key": token,
                "store_value": json.dumps(config),
            }
            for row_id, (token, config) in enumerate(self.receivers.items(), start=1)
        ]
        self.folder.mkdir(exist_ok=True)
        for name, schema_ddl in SCHEMAS.items():
            rows = self.rows[name] + (receivers if name == "store_rows" else [])
            table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(schema_ddl))
            )
            pq.write_table(table, self.folder / f"{name}.parquet")
        return str(self.folder)


NAMES = ["Disk", "disk", "Läuft. langsam", "Queue"]
IDENTIFIERS = ["", "h1", "h1", "H1", "h2", "h3"]
DATACENTERS = [None, "", "east", "east", "EAST", "null", "west", "firing"]
DESCRIPTIONS = [None, "", "h1 is 90% full", "h1 is 90% full", "line one\nline 2"]
TITLES = [None, "", " \t\u00a0\n", "Disk full", "Disk full", "Disk full (1 firing)"]
LINKS = [
    None,
    "",
    "no.scheme/d/x",
    "https://wiki.example/a b?{x}=%zz",
    'https://m.example/graph?g0.expr=up{a="b c"}&g0.tab=1&g0.tab&g0Xtab=2#g0.tab=3',
    "https://m.example/#/graph?g0.expr=up",
    "HTTP://b.example/d/x?to=1&fromage=2&from=3&to=4&",
    "https://b.example/d/x?#top?y",
    "https://b.example/d/x?&a=\n",
    "https://l.example/app/kibana",
    "https://l.example/app/kibana?s=1#/find?_a=(b)&_g=old&_g?why#more",
    "https://l.example/app/kibana#a#b",
]


def random_site(folder, seed, deliveries=500):
    """Generate a site with low-cardinality keys and dirty data so that edge cases often overlap."""
    site = SiteBuilder(folder)
    rng = random.Random(seed)
    _add_lookups(site)
    _add_history(site, rng)
    _add_legacy(site, rng)
    for i in range(deliveries):
        _add_delivery(site, rng, minute=i + rng.choice([0, 0, 0, 0, -7, 9, 0.25]))
    for _ in range(deliveries // 20):
        site.add("deliveries", **rng.choice(site.rows["deliveries"]))
    rng.shuffle(site.rows["deliveries"])
    return site


def _add_lookups(site):
    site.add("categories", category_id=2, category_name="General")
    for user_id, username in [(3, "Émile"), (2, "éMILE"), (4, "ana")]:
        site.add("site_users", user_id=user_id, username=username)
    for group_id, group_name in [(7, "Ops"), (8, "Data")]:
        site.add("site_groups", group_id=group_id, group_name=group_name)
    site.receivers[TOKEN] |= {
        "assignee_group_id": 7,
        "created_at": "2025-01-01T02:00:00.5+02:00",
    }
    site.receivers[OTHER_TOKEN] |= {"assignee_group_id": 99, "created_at": "last year"}
    site.receivers["c" * 64] = {
        "category_id": 99,
        "topic_map": {"Disk": 4, "Gone": None},
    }
    site.receivers["short"] = {}
    for row_id, plugin, value in [
        (90, "other", "{}"),
        (91, "alert-intake", '{"category_id":1'),
    ]:
        site.add(
            "store_rows",
            row_id=row_id,
            plugin_name=plugin,
            store_key="d" * 64,
            store_value=value,
        )


def _add_history(site, rng):
    def random_time():
        day = rng.choice([-200, -115, -114, -40, -2, -1, -1, -1])
        return at(
            days=day,
            minutes=5 * rng.randint(-12, 12),
            microseconds=rng.choice([0, 0, 1, 999]),
        )

    for incident_id in range(1, 41):
        created_at = random_time()
        predecessors = [None, 99, incident_id, incident_id + 1] + [incident_id - 1] * 6
        site.incident(
            incident_id,
            routed=False,
            prev_incident_id=rng.choice(predecessors),
            token=rng.choice([TOKEN, TOKEN, OTHER_TOKEN, None]),
            alertname=rng.choice([*NAMES, "Fan", "Heat", "Link", None]),
            category_id=rng.choice([1, 1, 2, 99, None]),
            base_title=rng.choice(TITLES),
            topic_body=rng.choice([None, "", " See the runbook. "]),
            tags=rng.choice(
                [None, [], ["firing", None, "old"], ["west", "east", "east"]]
            ),
            closed=incident_id == 4 or incident_id > 5 and rng.random() < 0.5,
            created_at=created_at,
            closed_at=rng.choice(
                [None, created_at + timedelta(minutes=rng.randint(-9, 90))]
            ),
            deleted_at=at(-5) if incident_id in (3, 20, 21) else None,
            assignee_user_id=rng.choice([None, None, 2, 99]),
            assignee_group_id=rng.choice([None, 7, 8, 99]),
        )
    # Three routes share incident 1; others point to deleted, closed and missing incidents.
    for token, incident_ids in [(TOKEN, [1, 1, 3, 99]), (OTHER_TOKEN, [1, 2, 4])]:
        for name, incident_id in zip(NAMES, incident_ids):
            site.route(incident_id, token, name)

    for _ in range(450):
        incident_id = rng.choice([1, 2, 3, 5, 99, *[rng.randint(1, 36)] * 8])
        start = (
            at(rng.randint(0, 150))
            if incident_id < 4 and rng.random() < 0.4
            else random_time()
        )
        site.episode(
            rng.choice(IDENTIFIERS),
            rng.choice(
                ["firing", "firing", "suppressed", "stale", "Firing", *["resolved"] * 4]
            ),
            incident_id=incident_id,
            external_url=rng.choice(
                [SOURCE, SOURCE, OTHER_SOURCE, f"https://{incident_id // 3}.example"]
            ),
            datacenter=rng.choice([*DATACENTERS, f"dc{rng.randint(0, 20)}"]),
            description=rng.choice(DESCRIPTIONS),
            starts_at=start,
            ends_at=rng.choice(
                [None, *(start + timedelta(minutes=m) for m in (-20, 0, 5, 10, 3000))]
            ),
            generator_url=rng.choice(LINKS),
            link_url=rng.choice(LINKS),
            link_text=rng.choice([None, "", "Logs"]),
            last_suppressed_at=rng.choice(
                [None, at(days=-90), at(days=-90, microseconds=-1), at(9)]
            ),
        )


def _add_legacy(site, rng):
    def random_legacy_fields():
        return {
            "external_url": rng.choice([SOURCE, OTHER_SOURCE]),
            "status": rng.choice(["firing", "resolved"]),
            "datacenter": rng.choice(DATACENTERS),
            **{
                link: rng.choice(LINKS[:4])
                for link in ("graph_url", "logs_url", "grafana_url")
            },
        }

    def random_history_entry():
        times = ["2025-03-04T05:06:07.123456789Z"] * 4 + [
            "2025-03-04T05:06:07-03:30",
            "soon",
            None,
        ]
        entry = random_legacy_fields() | {"id": rng.choice([None, None, *IDENTIFIERS])}
        entry |= {"starts_at": rng.choice(times), "ends_at": rng.choice(times)}
        return {name: value for name, value in entry.items() if rng.random() < 0.95}

    for row_id in range(80):
        identifier = rng.choice([None, None, None, *IDENTIFIERS])
        keys = {
            "legacy_id": row_id,
            "incident_id": rng.randint(1, 10),
            "identifier": identifier,
        }
        site.add(
            "legacy_alerts", starts_at=at(days=-400), **keys, **random_legacy_fields()
        )
        history = json.dumps(
            {"alerts": [random_history_entry() for _ in range(rng.randint(0, 7))]}
        )
        invalid_histories = [
            None,
            history[:-3],
            "[]",
            "{}",
            '{"alerts":{}}',
            '{"alerts":"[{}]"}',
        ]
        name, value = rng.choice(
            [("alert_history", history)] * 3
            + [("alert_history", rng.choice(invalid_histories)), ("other", history)]
            + [("alert_history_version", rng.choice(["2", "2", "1", "two", None]))] * 2
        )
        field = {"field_id": row_id, "field_name": name, "field_value": value}
        site.add(
            "incident_fields", incident_id=rng.choice([99, *range(1, 22)]), **field
        )


def _add_delivery(site, rng, minute):
    def random_alerts(statuses, max_count, name=None):
        raw_alerts = [
            alert(
                rng.choice([None, *IDENTIFIERS[:4]]),
                rng.choice(statuses),
                end=rng.choice([None, minute]),
                name=name or rng.choice([*NAMES, None]),
                datacenter=rng.choice(
                    ["east"] * 12 + DATACENTERS + [f"dc{rng.randint(0, 30)}"]
                ),
                description=rng.choice([None] * 6 + DESCRIPTIONS),
                link_text=rng.choice([None] * 9 + ["Logs"]),
                labels={"team": rng.choice([None, "", "a", "a "])},
            )
            for _ in range(rng.randint(0, max_count))
        ]
        tz = timezone(timedelta(minutes=rng.choice([0, -210])))
        for raw in raw_alerts:
            start = at(minute // 20 * 20 + rng.choice([-40, 0, 0, 15, 60]))
            raw["startsAt"] = (
                start.astimezone(tz).isoformat() if rng.random() < 0.99 else "today"
            )
        return raw_alerts

    token = rng.choice(
        [TOKEN] * 30 + [OTHER_TOKEN] * 15 + [None, TOKEN.upper(), "c" * 64, "d" * 64]
    )
    metadata = {"minute": minute, "token": token}
    source = rng.choice([SOURCE, SOURCE, OTHER_SOURCE])
    name = rng.choice([*NAMES, "Disk"])
    non_firing = ["suppressed", "resolved", "pending", None]
    draw = rng.random()
    if draw < 0.6:
        site.webhook(
            *random_alerts(
                ["firing"] * 6 + ["active", "resolved", *non_firing], 4, name
            ),
            status=rng.choice(["firing", "firing", "resolved", None]),
            name=name,
            source=source,
            group_labels=rng.choice([None, {"z": "1", "gone": None, "a": name}]),
            datacenter=rng.choice([None, "east"]),
            topic_title=rng.choice(TITLES + ["Disk full"] * 9),
            topic_body=rng.choice([None, None, None, "", "Runbook"]),
            topic_tags=rng.choice([None] * 9 + ["", ",", "a, b,,c,,", "firing"]),
            topic_assignee=rng.choice([None, None, "", "ÉMILE", "nobody"]),
            topic_group_assignee=rng.choice([None, "OPS", "nobody"]),
            **metadata,
        )
    elif draw < 0.82:
        site.snapshot(
            *random_alerts(["firing"] * 5 + ["suppressed", *non_firing], 22),
            source=source,
            **metadata,
        )
    elif draw < 0.88:
        site.close(
            name=name,
            action="close" if minute > 60 or name in NAMES[2:] else "pin",
            **metadata,
        )
    elif draw < 0.96 and site.rows["deliveries"]:
        original = rng.choice(site.rows["deliveries"][-6:])
        site.deliver(original["kind"], original["body"], minute, original["token"])
    else:
        unlabelled = {"externalURL": source, "data": [{"status": "resolved"}]}
        invalid_bodies = [None, "", "[]", "null", '{"externalURL":"cut']
        invalid_bodies += [{}, {"externalURL": source}, unlabelled]
        kind = rng.choice(["webhook", "snapshot", "control", "ping", None])
        site.deliver(kind, rng.choice(invalid_bodies), **metadata)
