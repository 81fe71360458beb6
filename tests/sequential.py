"""The lifecycle rules by brute force, one delivery after the other, to check the jobs against."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from alertloom.lifecycle.state import ALERT_COLUMNS, EPISODE_ID

FIVE_MINUTES = timedelta(minutes=5)
ACTIVE_STATUSES = ("firing", "suppressed")
ENDING_COLUMNS = ("status", "description", "ends_at")
FIRING_COLUMNS = (
    *ENDING_COLUMNS,
    "datacenter",
    "generator_url",
    "link_url",
    "link_text",
)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_json_object(text):
    def without_nulls(members):
        return {name: value for name, value in members if value is not None}

    try:
        value = json.loads(text, object_pairs_hook=without_nulls)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)", text or ""
    ):
        return None
    try:
        return None if text.startswith("0001") else datetime.fromisoformat(text)
    except ValueError:
        return None


def normalize_alert(pos, sent):
    status = sent.get("status")
    labels = sent["labels"]
    notes = sent.get("annotations", {})
    status = status.get("state") if isinstance(status, dict) else status
    return {
        "pos": pos,
        "alertname": labels.get("alertname"),
        "datacenter": labels.get("datacenter"),
        "identifier": labels.get("id", ""),
        "status": "firing" if status == "active" else status,
        "starts_at": parse_timestamp(sent.get("startsAt")),
        "ends_at": (
            parse_timestamp(sent.get("endsAt")) if status == "resolved" else None
        ),
        "generator_url": sent.get("generatorURL"),
        **{name: notes.get(name) for name in ("description", "link_url", "link_text")},
    }


def decode(row):
    """The delivery with its body taken apart, or None if it is not well-formed."""
    body = parse_json_object(row["body"])
    try:
        if row["kind"] == "control":
            return row | {"alertname": body["alertname"], "action": body.get("action")}
        sent = body[{"webhook": "alerts", "snapshot": "data"}[row["kind"]]]
        alerts = [normalize_alert(pos, alert) for pos, alert in enumerate(sent)]
        found = row | {"source": body["externalURL"], "alerts": alerts}
        if any(a["status"] == "firing" and not a["starts_at"] for a in alerts):
            return None
        if row["kind"] == "snapshot":
            return found
        labels = body["commonLabels"]
        notes = body.get("commonAnnotations", {})
        grouped_by = ", ".join(
            f"{k}: {v}" for k, v in body.get("groupLabels", {}).items()
        )
        listed = notes.get("topic_tags", "").rstrip(",")
        return found | {
            "alertname": labels["alertname"],
            "status": body.get("status"),
            "base_title": notes.get("topic_title", grouped_by),
            "topic_body": notes.get("topic_body"),
            "tags": {labels.get("datacenter"), *(listed.split(",") if listed else [])}
            - {None},
        }
    except (KeyError, TypeError):
        return None


def format_title(base, firing):
    base = base if (base or "").strip() else "Untitled alert topic"
    return f"{base} ({firing} firing)" if firing else base


class SequentialModel:
    """Applies a folder's feed and keeps everything that the jobs report.

    `admit(model, row)` is asked before each delivery, and may hold it back or change the site.
    """

    def __init__(
        self,
        data_dir,
        kinds=("webhook", "snapshot", "control"),
        stored=True,
        admit=None,
    ):
        self.incidents = {}
        self.routes = {}
        self.episodes = defaultdict(list)
        self.transitions = []
        self.changes = []
        self.revisions = []
        self.bumps = []
        self.reached, self.accepted = [], {}
        self.receivers = {
            row["store_key"]: parse_json_object(row["store_value"]) or {}
            for row in read_table(data_dir, "store_rows")
            if row["plugin_name"] == "alert-intake"
        }
        if stored:
            self._load(data_dir, self.receivers)
        self.categories = {
            row["category_id"] for row in read_table(data_dir, "categories")
        }
        self.by_seq = {row["seq"]: row for row in read_table(data_dir, "deliveries")}
        for seq, row in sorted(self.by_seq.items()):
            if admit and not admit(self, row):
                continue
            category_id = self.receivers.get(row["token"], {}).get("category_id")
            addressed = row["kind"] in kinds and category_id in self.categories
            if addressed and (delivery := decode(row)):
                apply = getattr(self, f"_on_{row['kind']}")
                self.accepted[seq] = apply(delivery | {"category_id": category_id})

    @property
    def comebacks(self):
        def occurrence(episode):
            return episode["external_url"], episode["identifier"], episode["starts_at"]

        for key, episodes in self.episodes.items():
            for swept in (episode for episode in episodes if episode["stale_seq"]):
                same = (
                    e["opened_seq"]
                    for e in episodes
                    if occurrence(e) == occurrence(swept)
                )
                if later := [seq for seq in same if seq and seq > swept["stale_seq"]]:
                    sweep = self.by_seq[swept["stale_seq"]]
                    back = self.by_seq[min(later)]
                    hidden = back["received_at"] - sweep["received_at"]
                    yield swept | {
                        "return_seq": back["seq"],
                        "hidden_seconds": hidden.total_seconds(),
                        "foreign_sweep": self.incidents[key]["token"] != sweep["token"],
                    }

    @property
    def alerts(self):
        return [episode for episodes in self.episodes.values() for episode in episodes]

    @property
    def incident_rows(self):
        return [
            incident
            | {
                "tags": sorted(incident["tags"]),
                "firing_count": self._firing(key),
                "datacenters": sorted(
                    {e["datacenter"] for e in self.episodes[key]} - {None}
                ),
            }
            for key, incident in self.incidents.items()
        ]

    @property
    def route_rows(self):
        names = ("token", "alertname", "incident_id", "incident_seq")
        return [dict(zip(names, route + key)) for route, key in self.routes.items()]

    def _load(self, data_dir, receivers):
        unused = dict.fromkeys(
            ("opened_seq", "opened_pos", "incident_seq", "stale_seq")
        )
        for row in read_table(data_dir, "alerts"):
            self.episodes[row["incident_id"], None].append(row | unused)
        for row in read_table(data_dir, "incidents"):
            key = (row["incident_id"], None)
            self.incidents[key] = row | {
                "incident_seq": None,
                "prev_incident_seq": None,
                "title": format_title(row["base_title"], self._firing(key)),
                "tags": set(row["tags"] or []) - {None},
            }
        for token, receiver in receivers.items():
            for name, incident_id in receiver.get("topic_map", {}).items():
                self.routes[token, name] = (incident_id, None)

    def _firing(self, key):
        return sum(episode["status"] == "firing" for episode in self.episodes[key])

    def _open_incident(self, token, name):
        key = self.routes.get((token, name))
        incident = self.incidents.get(key)
        return (
            key
            if incident and not incident["closed"] and not incident["deleted_at"]
            else None
        )

    def _on_control(self, delivery):
        incident = self.incidents.get(
            self.routes.get((delivery["token"], delivery["alertname"]))
        )
        if delivery["action"] == "close" and incident and not incident["closed"]:
            incident.update(closed=True, closed_at=delivery["received_at"])

    def _on_webhook(self, delivery):
        route = (delivery["token"], delivery["alertname"])
        key = existing = self._open_incident(*route)
        if not existing and delivery["status"] != "resolved":
            key = self._create(delivery, route)
        changed, _ = self._merge(delivery, lambda alert: key)
        if changed:
            self._record(delivery, key, changed[key], needs_revision=bool(existing))
        return key

    def _on_snapshot(self, delivery):
        token = delivery["token"]
        changed, listed = self._merge(
            delivery, lambda a: self._open_incident(token, a["alertname"])
        )
        for key in [
            key for key, incident in self.incidents.items() if not incident["closed"]
        ]:
            for episode in self.episodes[key]:
                if (
                    episode["external_url"] == delivery["source"]
                    and episode["status"] in ACTIVE_STATUSES
                    and listed.get((key, episode["identifier"])) not in ACTIVE_STATUSES
                    and delivery["received_at"] - episode["starts_at"] > FIVE_MINUTES
                ):
                    self._write(
                        delivery,
                        episode,
                        {"status": "stale", "stale_seq": delivery["seq"]},
                    )
                    changed[key] += 1
        named = {key for route, key in self.routes.items() if route[0] == token}
        for key, count in changed.items():
            editable = key in named and not self.incidents[key]["deleted_at"]
            self._record(delivery, key, count, needs_revision=editable)

    def _create(self, delivery, route):
        announced = sum(alert["status"] == "firing" for alert in delivery["alerts"])
        key = (None, delivery["seq"])
        before = self.routes.get(route, (None, None))
        self.routes[route] = key
        self.incidents[key] = delivery | {
            "incident_id": None,
            "incident_seq": delivery["seq"],
            "prev_incident_id": before[0],
            "prev_incident_seq": before[1],
            "title": format_title(delivery["base_title"], announced),
            "tags": delivery["tags"] | ({"firing"} if announced else set()),
            "created_at": delivery["received_at"],
            "bumped_at": delivery["received_at"],
            "closed": False,
            "closed_at": None,
            "deleted_at": None,
        }
        return key

    def _merge(self, delivery, incident_of):
        changed, listed = defaultdict(int), {}
        for alert in delivery["alerts"]:
            key, status = incident_of(alert), alert["status"]
            if not key:
                continue
            place = {"seq": delivery["seq"], "external_url": delivery["source"]}
            self.reached.append(
                alert | place | {"incident_id": key[0], "incident_seq": key[1]}
            )
            if (key, alert["identifier"]) in listed:
                continue
            listed[key, alert["identifier"]] = status
            if status not in (*ACTIVE_STATUSES, "resolved"):
                continue
            active = [
                episode
                for episode in self.episodes[key]
                if episode["identifier"] == alert["identifier"]
                and episode["external_url"] == delivery["source"]
                and episode["status"] in ACTIVE_STATUSES
            ]
            if status == "firing" and not active:
                active = [self._start_episode(delivery, key, alert)]
            values = {
                n: alert[n]
                for n in (FIRING_COLUMNS if status == "firing" else ENDING_COLUMNS)
            }
            compared = values if status == "firing" else ("status", "description")
            if status == "suppressed":
                values["last_suppressed_at"] = delivery["received_at"]
            for episode in active:
                if any(episode[name] != values[name] for name in compared):
                    self._write(delivery, episode, values)
                    changed[key] += 1
        return changed, listed

    def _start_episode(self, delivery, key, alert):
        episode = alert | dict.fromkeys(
            ("status", "alert_id", "last_suppressed_at", "stale_seq")
        )
        episode |= {"opened_seq": delivery["seq"], "opened_pos": alert["pos"]}
        episode |= {"incident_id": key[0], "incident_seq": key[1]}
        episode["external_url"] = delivery["source"]
        self.episodes[key].append(episode)
        return episode

    def _write(self, delivery, episode, values):
        if episode["status"] != values["status"]:
            cause = {"seq": delivery["seq"], "changed_at": delivery["received_at"]}
            turn = {"old_status": episode["status"], "new_status": values["status"]}
            self.transitions.append(episode | cause | turn)
        episode.update(values)

    def _record(self, delivery, key, count, needs_revision):
        change = {
            "seq": delivery["seq"],
            "received_at": delivery["received_at"],
            "incident_id": key[0],
            "incident_seq": key[1],
            "episodes_changed": count,
            "firing_count": self._firing(key),
            "needs_revision": needs_revision,
        }
        self.changes.append(change)
        if needs_revision:
            self._revise(delivery, key, change)

    def _revise(self, delivery, key, change):
        incident = self.incidents[key]
        firing = change["firing_count"]
        before = dict(incident)
        if delivery["kind"] == "webhook":
            incident.update(
                base_title=delivery["base_title"], topic_body=delivery["topic_body"]
            )
        tags = before["tags"] | delivery.get("tags", set())
        tags |= {episode["datacenter"] for episode in self.episodes[key]}
        incident["tags"] = (tags - {None, "firing"}) | ({"firing"} if firing else set())
        incident["title"] = format_title(incident["base_title"], firing)
        flags = {
            "title_changed": incident["title"] != before["title"],
            "body_changed": (incident["topic_body"] or "")
            != (before["topic_body"] or ""),
            "tags_changed": incident["tags"] != before["tags"],
        }
        kind = "revised" if any(flags.values()) else "reload"
        self.revisions.append(
            change | flags | {"title": incident["title"], "kind": kind}
        )
        if firing and flags["title_changed"]:
            bumped = delivery["received_at"] - incident["bumped_at"] > FIVE_MINUTES
            refused = incident.get("refused", 0)
            incident["refused"] = 0 if bumped else refused + 1
            if bumped:
                incident.update(
                    bumped_at=delivery["received_at"],
                    bump_no=before.get("bump_no", 0) + 1,
                )
            self.bumps.append(
                incident | change | {"bumped": bumped, "refused_before": refused}
            )


def diff_episodes(before, after):
    """The episodes in which two models differ."""
    old, new = (
        {
            tuple(map(episode.get, EPISODE_ID)): {
                name: episode[name] for name in ALERT_COLUMNS
            }
            for episode in model.alerts
        }
        for model in (before, after)
    )
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            values = new.get(key) or dict.fromkeys(ALERT_COLUMNS) | dict(
                zip(EPISODE_ID, key)
            )
            correction = (
                "added" if key not in old else "changed" if key in new else "withdrawn"
            )
            yield values | {
                "correction": correction,
                "old_status": old.get(key, {}).get("status"),
            }


def reference_page_rank(nodes, weights, iterations=20):
    """Weighted PageRank, where `weights` maps (node, target) to the weight of that edge."""
    outgoing = defaultdict(int)
    for (node, _), weight in weights.items():
        outgoing[node] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        stranded = sum(score for node, score in scores.items() if node not in outgoing)
        received = dict.fromkeys(nodes, stranded / len(nodes))
        for (node, target), weight in weights.items():
            received[target] += scores[node] * weight / outgoing[node]
        scores = {node: 0.15 / len(nodes) + 0.85 * received[node] for node in nodes}
    return scores
