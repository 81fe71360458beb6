"""A batch of deliveries, parsed and validated once for all downstream steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.sources.deliveries import (
    QUARANTINE_COLUMNS,
    VERDICT,
    ParseDepth,
    validate_and_dedupe,
)
from alertloom.sources.workspace import stage

_LINKS = ("generator_url", "link_url", "link_text")


@dataclass(frozen=True)
class Feed:
    """Validated deliveries and their batch statistics.

    Attributes:
        count: The number of deliveries, including rejected ones.
        last_seq: The highest `seq`, or None if the batch is empty.
        busiest: The maximum number of deliveries plus alerts per token or source.
        most_snapshots: The maximum number of accepted snapshots per source.
    """

    screened: DataFrame
    count: int
    last_seq: int | None
    busiest: int
    most_snapshots: int

    @classmethod
    def of(
        cls,
        raw_deliveries: DataFrame,
        receivers: DataFrame,
        depth: ParseDepth = ParseDepth.DETAILS,
        texts: bool = True,
    ) -> Feed:
        """Validate, deduplicate and stage raw deliveries.

        If `texts` is False, validation is unchanged, but descriptions, links, titles and bodies
        are dropped. Revisions need these fields; routes and statuses do not.
        """
        deliveries = validate_and_dedupe(raw_deliveries, receivers, depth).drop(
            "group_key", "topic_title", "topic_tags"
        )
        deliveries = (
            _clear_unused_links(deliveries) if texts else _drop_text_fields(deliveries)
        )
        deliveries = stage(deliveries, receivers.sparkSession)
        sender_stats = deliveries.groupingSets(
            [["token"], ["external_url"]], "token", "external_url"
        ).agg(
            *exprs(
                "grouping(token) = 1 AS is_source",
                "count(*) AS deliveries",
                "max(seq) AS last_seq",
                "sum(1 + coalesce(array_size(alerts.pos), 0)) AS load",
                "count_if(kind = 'snapshot' AND reason IS NULL) AS snapshots",
            )
        )
        batch_stats = sender_stats.selectExpr(
            "coalesce(sum(deliveries) FILTER (WHERE is_source), 0)",
            "max(last_seq)",
            "coalesce(max(load), 0)",
            "coalesce(max(snapshots) FILTER (WHERE is_source), 0)",
        ).first()
        return cls(deliveries, *batch_stats)

    @property
    def accepted(self) -> DataFrame:
        return self.screened.where("reason IS NULL").drop("reason", "body")

    @property
    def rejected(self) -> DataFrame:
        return self.screened.where("reason IS NOT NULL").selectExpr(
            *QUARANTINE_COLUMNS, VERDICT
        )


def _clear_unused_links(deliveries: DataFrame) -> DataFrame:
    """Null out the links of non-firing alerts, since only firing alerts write them to episodes."""

    def clear_links_unless_firing(alert: Column) -> Column:
        return F.when(alert["status"] == "firing", alert).otherwise(
            _clear_fields(alert, _LINKS)
        )

    return deliveries.withColumn(
        "alerts", F.transform("alerts", clear_links_unless_firing)
    )


def _drop_text_fields(deliveries: DataFrame) -> DataFrame:
    alerts = F.transform(
        "alerts", lambda alert: _clear_fields(alert, ("description", *_LINKS))
    )
    return deliveries.withColumn("alerts", alerts).drop("base_title", "topic_body")


def _clear_fields(alert: Column, fields: Sequence[str]) -> Column:
    for field in fields:
        alert = alert.withField(field, F.expr("string(NULL)"))
    return alert
