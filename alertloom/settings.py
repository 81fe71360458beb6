"""Site configuration. Jobs take the current time from `as_of`, never from the wall clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """Site settings shared by the jobs.

    Attributes:
        as_of: The point in time at which reports evaluate the stored tables.
        first_day: The start date of daily reports, which end on the day before `as_of`.
        train_until: The training cutoff. Models train on data known before it and score the rest.
        base_url: The base URL of the site that hosts the incidents.
        assign_incidents: Whether to assign a new incident to the user or group in its webhook.
        graph_pattern: A Java regex that matches metric graph links.
        dashboard_pattern: A Java regex that matches dashboard links.
        logs_pattern: A Java regex that matches log search links. A blank or invalid pattern
            matches nothing.
    """

    as_of: datetime = datetime(2026, 7, 1, tzinfo=UTC)
    first_day: date = date(2026, 1, 1)
    train_until: datetime = datetime(2026, 5, 15, tzinfo=UTC)
    base_url: str = "https://forum.example"
    assign_incidents: bool = True
    graph_pattern: str = r"/graph\?g0\.expr="
    dashboard_pattern: str = r"/d/"
    logs_pattern: str = r"/app/kibana"

    def __post_init__(self) -> None:
        for timestamp in (self.as_of, self.train_until):
            if not isinstance(timestamp, datetime) or timestamp.tzinfo is None:
                raise ValueError(
                    f"{timestamp} is not a time with a zone, like 2026-07-01T00:00:00Z"
                )

    @property
    def last_day(self) -> date:
        """The last complete UTC day before `as_of`."""
        return self.as_of.astimezone(UTC).date() - timedelta(days=1)


DEFAULTS = Settings()
