"""Test each lifecycle rule against hand-written expectations.

A scenario is a generator that sends its deliveries, yields, and then asserts on the result. Each
has a unique alert name and source, so all scenarios can share one site and one job run.
"""

from functools import partial

import pytest

from alertloom.plans.processing import advance_state
from tests.compare import collect_rows
from tests.sites import OTHER_TOKEN, SiteBuilder, alert, at

SCENARIOS = []


def scenario(play):
    SCENARIOS.append(play)
    return play


class Rule:
    """Input builders and results scoped to one scenario's alert name and source."""

    def __init__(self, site, name, incident_id):
        self.name = name
        self.incident_id = incident_id
        self.source = f"https://{name}.example"
        self.alert = partial(alert, name=name)
        self.webhook = partial(
            site.webhook, name=name, source=self.source, topic_title="Title"
        )
        self.snapshot = partial(site.snapshot, source=self.source)
        self.close = partial(site.close, name=name)
        self.route = partial(site.route, incident_id, name=name)
        self.store_incident = partial(site.incident, incident_id, alertname=name)
        self.store_episode = partial(
            site.episode, incident_id=incident_id, external_url=self.source
        )

    def read(self, incidents, alerts):
        scenario_rows = (row for row in incidents if row["alertname"] == self.name)
        self.incidents = sorted(scenario_rows, key=lambda row: row["incident_seq"] or 0)
        scenario_rows = (
            row for row in alerts if row["external_url"].startswith(self.source)
        )
        self._alerts = sorted(
            scenario_rows,
            key=lambda a: (a["opened_seq"] or 0, a["alert_id"] or a["opened_pos"]),
        )

    def episodes(self, *columns):
        return [tuple(row[name] for name in columns) for row in self._alerts]

    def incident(self, *columns):
        [incident] = self.incidents
        return tuple(incident[name] for name in columns)

    @property
    def statuses(self):
        return [row["status"] for row in self._alerts]


@scenario
def first_webhook_opens_an_incident(rule):
    payload = rule.alert(
        datacenter="own", description="full", link_url="https://x", link_text="Logs"
    )
    rule.webhook(
        payload, minute=1, datacenter="east", topic_body="Look", topic_tags="b, a,,c,,"
    )
    yield
    assert rule.incident("title", "body", "category_id") == (
        "Title (1 firing)",
        "Look",
        1,
    )
    assert rule.incident("tags", "bumped_at") == (
        ["", " a", "b", "c", "east", "firing"],
        at(1),
    )
    assert rule.episodes("description", "link_text", "ends_at") == [
        ("full", "Logs", None)
    ]


@scenario
def group_labels_make_the_title_in_payload_order(rule):
    rule.webhook(
        rule.alert(None), topic_title=None, group_labels={"zone": "b", "app": "shop"}
    )
    yield
    assert rule.incident("title") == ("zone: b, app: shop (1 firing)",)
    assert rule.episodes("identifier") == [("",)]


@scenario
def blank_title_does_not_fall_back_on_group_labels(rule):
    rule.webhook(topic_title="\t\n")
    yield
    assert rule.incident("title", "tags") == ("Untitled alert topic", [])


@scenario
def first_title_counts_repeats_but_episodes_do_not(rule):
    rule.webhook(rule.alert("a"), rule.alert("b"), rule.alert("a"))
    yield
    assert rule.incident("title", "firing_count") == ("Title (3 firing)", 2)


@scenario
def earlier_resolution_hides_a_firing_in_the_same_delivery(rule):
    rule.webhook(rule.alert(status="resolved"), rule.alert())
    yield
    assert len(rule.incidents) == 1
    assert rule.statuses == []


@scenario
def resolved_webhook_opens_nothing(rule):
    rule.webhook(rule.alert(), status="resolved")
    rule.snapshot(rule.alert())
    yield
    assert rule.incidents == []


@scenario
def last_resolution_drops_the_count_and_the_firing_tag(rule):
    rule.webhook(rule.alert(datacenter="east"))
    rule.webhook(rule.alert(status="resolved", end=7), status="resolved")
    yield
    assert rule.incident("title", "tags", "closed") == ("Title", ["east"], False)
    assert rule.episodes("status", "ends_at", "datacenter") == [
        ("resolved", at(7), "east")
    ]


@scenario
def reminder_changes_neither_start_nor_text(rule):
    rule.webhook(rule.alert(start=-3, datacenter="east"), topic_body="Old")
    rule.webhook(
        rule.alert(start=9, datacenter="east"), topic_title="New", topic_body="New"
    )
    yield
    assert rule.incident("title", "body", "tags") == (
        "Title (1 firing)",
        "Old",
        ["firing"],
    )
    assert rule.episodes("starts_at") == [(at(-3),)]


@scenario
def absent_values_overwrite(rule):
    rule.webhook(rule.alert(datacenter="east", description="full"), topic_body="Old")
    rule.webhook(rule.alert())
    yield
    assert rule.episodes("datacenter", "description") == [(None, None)]
    assert rule.incident("body", "tags") == ("", ["firing"])


@scenario
def each_source_has_its_own_episode(rule):
    rule.webhook(rule.alert(datacenter="east"))
    rule.webhook(rule.alert(datacenter="west"), source=f"{rule.source}/west")
    rule.snapshot(minute=10)
    yield
    assert rule.statuses == ["stale", "firing"]
    assert rule.incident("title", "tags") == (
        "Title (1 firing)",
        ["east", "firing", "west"],
    )


@scenario
def close_freezes_and_the_next_incident_links_back(rule):
    first_seq = rule.webhook(rule.alert(), minute=61.5)
    rule.close(minute=70)
    rule.webhook(rule.alert(status="resolved"), status="resolved")
    rule.snapshot(minute=80)
    rule.webhook(rule.alert(), topic_body="Again")
    yield
    assert rule.statuses == ["firing", "firing"]
    assert [row["closed_at"] for row in rule.incidents] == [at(70), None]
    assert rule.incidents[1]["body"] == (
        f"Again\n\n[Previous alert](https://forum.example/t/{first_seq}) "
        '[date=2026-07-01 time=01:01:30 format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]\n\n'
    )


@scenario
def missing_predecessor_is_recorded_but_not_linked(rule):
    rule.route()
    rule.webhook(topic_body="Text")
    yield
    assert rule.incident("prev_incident_id", "body") == (rule.incident_id, "Text\n\n")


@scenario
def close_on_another_route_ends_a_shared_incident(rule):
    rule.store_incident()
    rule.route(token=OTHER_TOKEN)
    rule.close(token=OTHER_TOKEN)
    rule.webhook(rule.alert())
    yield
    assert [row["closed"] for row in rule.incidents] == [True, False]


@scenario
def silence_is_stamped_once_and_outlives_the_resolution(rule):
    rule.webhook(rule.alert("same"), rule.alert("reworded"))
    rule.snapshot(
        *(rule.alert(name, "suppressed") for name in ("same", "reworded", "new")),
        minute=10,
    )
    reworded = rule.alert("reworded", "suppressed", description="other")
    rule.snapshot(rule.alert("same", "suppressed"), reworded, minute=20)
    rule.webhook(rule.alert("same", "resolved"), rule.alert("reworded"))
    rule.webhook(rule.alert("same"))
    yield
    assert rule.episodes("status", "last_suppressed_at") == [
        ("resolved", at(10)),
        ("firing", at(20)),
        ("firing", None),
    ]


@scenario
def grace_runs_from_the_stored_start_and_includes_its_end(rule):
    rule.webhook(rule.alert("old", start=4.99), rule.alert("young", start=5))
    rule.webhook(rule.alert("old", start=9), minute=9)
    rule.snapshot(minute=10)
    yield
    assert rule.episodes("status", "ends_at") == [("stale", None), ("firing", None)]


@scenario
def unknown_status_counts_as_absent_and_a_return_is_a_new_episode(rule):
    rule.webhook(rule.alert())
    rule.snapshot(rule.alert(status="unprocessed"), rule.alert(), minute=10)
    rule.snapshot(rule.alert(), minute=20)
    yield
    assert rule.statuses == ["stale", "firing"]


@scenario
def snapshots_count_in_seq_order_whatever_their_clocks(rule):
    rule.snapshot(minute=60)
    rule.webhook(rule.alert())
    rule.snapshot(minute=4)
    yield
    assert rule.statuses == ["firing"]


@scenario
def another_receivers_snapshot_sweeps_without_revising(rule):
    rule.webhook(rule.alert())
    rule.snapshot(rule.alert(), minute=10, token=OTHER_TOKEN)
    yield
    assert rule.statuses == ["stale"]
    assert rule.incident("title", "firing_count") == ("Title (1 firing)", 0)


@scenario
def deleted_incident_takes_no_alerts_but_is_swept(rule):
    rule.store_incident(deleted_at=at(-1))
    rule.store_episode()
    rule.snapshot(rule.alert())
    yield
    assert rule.statuses == ["stale"]


@scenario
def close_shields_a_deleted_incident_from_sweeps(rule):
    rule.store_incident(deleted_at=at(-1))
    rule.store_episode()
    rule.close()
    rule.snapshot()
    yield
    assert rule.statuses == ["firing"]


@scenario
def stored_twins_change_together_but_go_stale_apart(rule):
    rule.store_incident()
    rule.store_episode(starts_at=at(-60))
    rule.store_episode(starts_at=at(0), status="suppressed", last_suppressed_at=at(-9))
    rule.snapshot(rule.alert(status="suppressed"), minute=1)
    rule.snapshot(minute=2)
    rule.webhook(rule.alert(status="resolved"))
    yield
    assert rule.episodes("status", "last_suppressed_at") == [
        ("stale", at(1)),
        ("resolved", at(-9)),
    ]


@scenario
def bump_waits_from_the_last_accepted_one(rule):
    for minute in (0, 3, 5, 6, 11):
        rule.webhook(rule.alert(f"host{minute}"), minute=minute)
    yield
    assert rule.incident("bumped_at") == (at(6),)


@scenario
def falling_count_bumps_unless_it_reaches_zero(rule):
    rule.webhook(rule.alert("a"), rule.alert("b"))
    rule.webhook(rule.alert("a", "resolved"), minute=60)
    rule.webhook(rule.alert("b", "resolved"), minute=120)
    yield
    assert rule.incident("bumped_at") == (at(60),)


@scenario
def assignment_happens_once_and_prefers_the_user(rule):
    for user in ("ÉMILE", None, "nobody"):
        rule.webhook(topic_assignee=user, topic_group_assignee="ops")
        rule.webhook(rule.alert(), topic_assignee="émile")
        rule.close()
    yield
    assignees = [
        (row["assignee_user_id"], row["assignee_group_id"]) for row in rule.incidents
    ]
    assert assignees == [(2, None), (None, 7), (None, None)]


@pytest.fixture(scope="module")
def played(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rules")
    site = SiteBuilder(base_dir / "site")
    site.add("site_users", user_id=2, username="Émile")
    site.add("site_groups", group_id=7, group_name="Ops")
    rules = [Rule(site, play.__name__, 1000 + n) for n, play in enumerate(SCENARIOS)]
    generators = {rule.name: play(rule) for rule, play in zip(rules, SCENARIOS)}
    for generator in generators.values():
        next(generator)
    version = advance_state(spark, site.write(), str(base_dir / "state"))
    incidents = collect_rows(version.read("incidents"))
    alerts = collect_rows(version.read("alerts"))
    for rule in rules:
        rule.read(incidents, alerts)
    return generators


@pytest.mark.parametrize("name", [play.__name__ for play in SCENARIOS])
def test_lifecycle_rule(played, name):
    with pytest.raises(StopIteration):
        next(played[name])
