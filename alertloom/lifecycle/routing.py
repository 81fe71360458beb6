"""Route each delivery to an incident, tracking incident opens and closes in feed order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_OPEN, ROUTE_KEY
from alertloom.lifecycle.state import INCIDENT_STRUCT, State
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import (
    LONG_MAX,
    LONG_MIN,
    Timeline,
    following,
    previous,
)
from alertloom.sources.deliveries import flatten

# Delivery columns required for routing.
HEADER_COLUMNS = [*ROUTE_KEY, "seq", "received_at", "kind", "status", "action"]

# Whether the route has an open incident after a row; null if the row does not change that state.
_LEAVES_OPEN_EXPR = """CASE
    WHEN kind = 'control' THEN false
    WHEN kind = 'webhook' AND NOT status <=> 'resolved' THEN true
END"""
_NEW_TARGET_STRUCT = """struct(
    struct(bigint(NULL) AS incident_id, seq AS incident_seq) AS incident,
    received_at AS created_at)"""


@dataclass(frozen=True)
class Routing:
    """Deliveries annotated with the incident each one was routed to.

    In addition to the delivery columns, `rows` contains:

    - `incident`: the open incident the row was routed to, or null.
    - `opens`: whether the row is the webhook that opened the incident.
    - `target`: (incident, created_at) on rows that set the route's target, otherwise null.
    - `prior`: the route's target before the row.
    - `repointed_seq`: the `seq` of the next webhook that opens an incident on the route.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        deliveries: DataFrame,
        state: State | None = None,
        at_most: int | None = None,
    ) -> Routing:
        """Route accepted deliveries, which must be deduplicated and have an `alertname`.

        If a route has no open incident, a non-resolved webhook opens one. All later deliveries
        on the route go to that incident until a close event ends it.
        """
        events = deliveries.where("kind != 'control' OR action = 'close'").withColumns(
            {
                "leaves_open": F.expr(_LEAVES_OPEN_EXPR),
                "target": F.expr(_NEW_TARGET_STRUCT),
            }
        )
        if state:
            events = events.unionByName(
                _stored_events(events, state), allowMissingColumns=True
            )
        timeline = (
            Timeline.of(events, ROUTE_KEY, ["seq"], at_most)
            .scan(was_open=previous("leaves_open"))
            .derive(
                opens="kind = 'webhook' AND leaves_open IS TRUE AND was_open IS NOT TRUE"
            )
            .derive(target="IF(opens OR kind = 'stored', target, NULL)")
            .scan(
                prior=previous("target"),
                repointed_seq=following("IF(opens, seq, NULL)"),
            )
            .derive(
                incident="IF(opens, target.incident, IF(was_open, prior.incident, NULL))"
            )
        )
        return cls(timeline.rows.drop("leaves_open", "was_open", "status", "action"))

    def observations(self, deliveries: DataFrame) -> DataFrame:
        """Return the alerts in `deliveries` that were routed to an open `incident`.

        Alerts make up most of the feed, so they bypass routing and are joined to its result here.
        """
        count_columns = [
            name for name in self.rows.columns if name.startswith("snapshots_")
        ]
        routed = self.rows.where("incident IS NOT NULL").selectExpr(
            "seq", "alertname AS route_name", "incident", *count_columns
        )
        return flatten(deliveries).join(routed, ["seq", "route_name"])

    @property
    def openings(self) -> DataFrame:
        """The webhooks that opened an incident."""
        return self.rows.where("opens")

    @property
    def closings(self) -> DataFrame:
        """The `closed_seq` and `closed_at` of the first close event for each `incident`."""
        return (
            self.rows.where("kind = 'control' AND prior IS NOT NULL")
            .groupBy(F.expr("prior.incident AS incident"))
            .agg(
                *exprs(
                    "min(seq) AS closed_seq", "min_by(received_at, seq) AS closed_at"
                )
            )
        )

    @property
    def tenures(self) -> DataFrame:
        """Each (token, incident) a route has targeted, with the mapping's end as `until_seq`."""
        return (
            self.rows.where("target IS NOT NULL")
            .groupBy("token", F.expr("target.incident AS incident"))
            .agg(F.expr(f"max(coalesce(repointed_seq, {LONG_MAX})) AS until_seq"))
        )

    @property
    def routes(self) -> DataFrame:
        """The routes after the last delivery."""
        return self.rows.where("target IS NOT NULL AND repointed_seq IS NULL").select(
            *ROUTE_KEY, "target.incident.*", "target.created_at"
        )


def _stored_events(events: DataFrame, state: State) -> DataFrame:
    """Convert stored routes to events that precede the feed, avoiding a join on all deliveries.

    Several routes may target the same stored incident. A close on any of them closes it for all,
    so the first close event is replicated to each route.
    """
    open_incidents = state.incidents.where(IS_OPEN).selectExpr(
        INCIDENT_STRUCT, "true AS is_open"
    )
    routes = state.routes.selectExpr(*ROUTE_KEY, INCIDENT_STRUCT, "created_at").join(
        open_incidents, "incident", "left"
    )
    seed_events = routes.selectExpr(
        *ROUTE_KEY,
        f"{LONG_MIN} AS seq",
        "'stored' AS kind",
        "is_open IS TRUE AS leaves_open",
        "struct(incident, created_at) AS target",
    )
    open_routes = routes.where("is_open").select(*ROUTE_KEY, "incident")
    close_events = (
        events.where("kind = 'control'")
        .transform(lookup, open_routes, ROUTE_KEY)
        .groupBy("incident")
        .agg(*exprs("min(seq) AS seq", "min_by(received_at, seq) AS received_at"))
        .join(open_routes, "incident")
        .selectExpr(
            *ROUTE_KEY,
            "seq",
            "received_at",
            "'control' AS kind",
            "false AS leaves_open",
        )
    )
    return seed_events.unionByName(close_events, allowMissingColumns=True)


def explode_snapshots(headers: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per entry in `names`, since each has its own route."""
    names_expr = "IF(kind = 'snapshot', array_compact(names), array(alertname))"
    return headers.withColumn("alertname", F.explode(F.expr(names_expr))).drop("names")
