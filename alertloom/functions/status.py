"""Shared key columns and SQL expressions for the alert lifecycle."""

ROUTE_KEY = ["token", "alertname"]
ALERT_KEY = ["incident_id", "external_url", "identifier"]

# Episode predicates.
IS_FIRING = "status = 'firing'"
IS_ACTIVE = "status IN ('firing', 'suppressed')"
IS_STALE = "status = 'stale'"
HAS_DURATION = "(status = 'resolved' AND ends_at >= starts_at)"

# Duration in seconds of an episode that satisfies HAS_DURATION.
DURATION_SECONDS = "((unix_micros(ends_at) - unix_micros(starts_at)) / 1e6)"

# Predicate for incidents that still accept alerts.
IS_OPEN = "(NOT closed AND deleted_at IS NULL)"
