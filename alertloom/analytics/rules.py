"""A rule is a (receiver, alert name) pair. Episodes map to rules through their incident."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertloom.functions.status import ROUTE_KEY


def incident_rules(incidents: DataFrame) -> DataFrame:
    """Return (incident_id, token, alertname) for every incident opened by a rule."""
    return incidents.select("incident_id", *ROUTE_KEY).dropna(subset=ROUTE_KEY)
