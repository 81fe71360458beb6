"""Window aggregates over each key's rows, without sending a hot key to a single task.

A window partitioned by key sorts all rows of a key in one task. A `Timeline` range-partitions
skewed keys into slices of consecutive rows. Each slice is scanned with an ordinary window, and
the result is merged with the partial aggregates carried over from the key's other slices. These
have one row per slice, so they stay small however large the input is. When no key is skewed, a
timeline is exactly a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.sources.workspace import stage

SLICE_ROWS_SETTING = "spark.alertloom.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
# Slices grow beyond the configured size to stay within this count, which also bounds the sample.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

# The bigint limits, used as sentinels for rows that must sort before or after all others.
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# The key hash comes first because sorts compare the first column fastest, and URLs share a prefix.
_SLICE_COLUMNS = ("_hash", "_long", "_slice")

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _AggregateTemplate:
    """SQL templates for a window function, its per-slice partial aggregate, and their merge."""

    window: str
    summary: str
    merge: str


_SUM = _AggregateTemplate(
    "sum({value})", "sum({value})", "coalesce({own} + {carried}, {own}, {carried})"
)
_TOTAL = replace(_SUM, merge="coalesce({carried}, {own})")
_MAX = _AggregateTemplate("max({value})", "max({value})", "greatest({own}, {carried})")
_MIN = _AggregateTemplate("min({value})", "min({value})", "least({own}, {carried})")
_LAST = _AggregateTemplate(
    "last({value}) IGNORE NULLS",
    "max_by({value}, IF(({value}) IS NULL, NULL, struct({order})))",
    "coalesce({own}, {carried})",
)
_NEXT = _AggregateTemplate(
    "lead({value}) IGNORE NULLS",
    "min_by({value}, IF(({value}) IS NULL, NULL, struct({order})))",
    "coalesce({own}, {carried})",
)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate for `Timeline.scan`. `value` is a SQL expression; nulls are ignored."""

    value: str
    fold: _AggregateTemplate
    rows: str
    slices: str = _PRECEDING_FRAME


def running_sum(value: str) -> WindowAggregate:
    """Return the sum up to and including the current row."""
    return WindowAggregate(value, _SUM, _CUMULATIVE_FRAME)


def running_min(value: str) -> WindowAggregate:
    """Return the minimum up to and including the current row."""
    return WindowAggregate(value, _MIN, _CUMULATIVE_FRAME)


def preceding_max(value: str) -> WindowAggregate:
    """Return the maximum before the current row."""
    return WindowAggregate(value, _MAX, _PRECEDING_FRAME)


def latest(value: str) -> WindowAggregate:
    """Return the last non-null value up to and including the current row."""
    return WindowAggregate(value, _LAST, _CUMULATIVE_FRAME)


def previous(value: str) -> WindowAggregate:
    """Return the last non-null value before the current row."""
    return WindowAggregate(value, _LAST, _PRECEDING_FRAME)


def following(value: str) -> WindowAggregate:
    """Return the first non-null value after the current row."""
    return WindowAggregate(value, _NEXT, rows="", slices="")


def total(value: str) -> WindowAggregate:
    """Return the sum over all rows of the key."""
    return WindowAggregate(value, _TOTAL, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Any number of scans share one shuffle and one sort."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
        stored: bool = False,
    ) -> Timeline:
        """Partition `rows` by `keys`, which may be null, in ascending `order` with nulls first.

        Rows that tie on all order columns stay in one slice, so add a tie-breaker or pre-aggregate
        if there can be many ties.

        The rows are staged and sampled to detect skewed keys. Both steps are skipped if
        `at_most`, an upper bound on the rows per key, fits in a slice. Set `stored` for rows read
        directly from a stored table, to sample them without staging.
        """
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        may_be_skewed = at_most is None or at_most > slice_rows
        if may_be_skewed and not stored:
            rows = stage(rows)
        df = rows.withColumn("_hash", F.xxhash64(*keys))
        sliced_df = _slice_skewed_keys(df, order, slice_rows) if may_be_skewed else None
        if sliced_df is not None:
            return cls(sliced_df, tuple(keys), tuple(order), sliced=True)
        # Repartition by the keys alone, so that a later grouping or join on them needs no shuffle.
        # The hash would not compress, so it is added after the shuffle.
        df = rows.repartition(*keys).withColumn("_hash", F.xxhash64(*keys))
        df = df.selectExpr("*", "false AS _long", "0 AS _slice")
        return cls(df, tuple(keys), tuple(order), sliced=False)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(*_SLICE_COLUMNS)

    def where(self, condition: str) -> Timeline:
        """Filter rows by `condition`. Later scans see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def derive(self, **columns: Column | str) -> Timeline:
        """Add or replace columns that depend only on the current row."""
        parsed = {
            name: F.expr(c) if isinstance(c, str) else c for name, c in columns.items()
        }
        return replace(self, frame=self.frame.withColumns(parsed))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply `func`, such as staging or a join, without re-slicing. It must keep all columns."""
        return replace(self, frame=func(self.frame))

    def first_of_ties(self, tie_breaker: str) -> Timeline:
        """Deduplicate on the key and order columns, keeping the row with the lowest `tie_breaker`.

        Tied rows share a slice, so unlike a scan this needs no values from other slices.
        """
        sort_key = f"struct({', '.join(self.order)})"
        is_tied = F.expr(
            f"lag({sort_key}) OVER ({self._window}, {tie_breaker}) <=> {sort_key}"
        )
        deduplicated = (
            self.frame.withColumn("_tied", is_tied).where("NOT _tied").drop("_tied")
        )
        return replace(self, frame=deduplicated)

    def split(self) -> tuple[Timeline, Timeline | None]:
        """Split into single-slice keys and skewed keys. The latter is None if nothing is sliced."""
        if not self.sliced:
            return self, None
        return replace(self.where("NOT _long"), sliced=False), self.where("_long")

    def scan(self, **aggregates: WindowAggregate) -> Timeline:
        """Add window aggregates. Each call makes a pass over the skewed keys, so batch them."""
        local_exprs = {
            name: f"{agg.fold.window.format(value=agg.value)} OVER ({self._window} {agg.rows})"
            for name, agg in aggregates.items()
        }
        if not self.sliced:
            return self.derive(**local_exprs)

        carried = self._carried(aggregates)
        merged = {
            name: F.expr(
                agg.fold.merge.format(own=local_exprs[name], carried=f"_carried_{name}")
            )
            for name, agg in aggregates.items()
        }
        keys = ", ".join(self.keys)
        same_slice = F.expr(
            f"_hash = _of_hash AND _slice = _of_slice AND struct({keys}) = _of_key"
        )
        df = self.frame.join(carried, same_slice, "left").withColumns(merged)
        return replace(self, frame=df.drop(*carried.columns))

    @property
    def _window(self) -> str:
        partition_cols = ", ".join([*_SLICE_COLUMNS, *self.keys])
        return f"PARTITION BY {partition_cols} ORDER BY {', '.join(self.order)}"

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute the cross-slice aggregates to merge into each slice of a skewed key."""
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        partial_aggs = [
            f"{agg.fold.summary.format(value=agg.value, order=order)} AS {name}"
            for name, agg in aggregates.items()
        ]
        carried_exprs = [
            f"{agg.fold.window.format(value=name)} "
            f"OVER (PARTITION BY {keys} ORDER BY _slice {agg.slices}) AS _carried_{name}"
            for name, agg in aggregates.items()
        ]
        slice_id = [
            "_hash AS _of_hash",
            "_slice AS _of_slice",
            f"struct({keys}) AS _of_key",
        ]
        return stage(
            self.frame.where("_long")
            .groupBy(*_SLICE_COLUMNS, *self.keys)
            .agg(*exprs(*partial_aggs))
            .selectExpr(*slice_id, *carried_exprs)
        )


def _slice_skewed_keys(
    rows: DataFrame, order: Sequence[str], slice_rows: int
) -> DataFrame | None:
    """Flag rows of skewed keys as `_long` and assign their `_slice`. Return None without skew.

    Slice boundaries come from a sample. They affect only load balancing, never the result.
    """
    row_count = rows.count()
    if row_count <= slice_rows:
        return None
    slice_rows = max(slice_rows, row_count // MAX_SLICES)
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)

    sort_key = f"struct({', '.join(order)})"
    samples = f"sort_array(collect_list({sort_key}))"
    boundaries = stage(
        rows.sample(samples_per_slice / slice_rows, seed=0)
        .groupBy("_hash")
        .agg(
            F.expr(
                f"filter({samples}, (cut, n) -> n > 0 AND n % {samples_per_slice} = 0) AS _cuts"
            )
        )
        .where("size(_cuts) > 0")
    )
    max_boundaries = boundaries.selectExpr("max(size(_cuts))").first()[0]
    if not max_boundaries:
        return None

    # There are at most about MAX_SLICES boundaries for any input, so they are safe to broadcast.
    rows = rows.join(F.broadcast(boundaries), "_hash", "left").selectExpr(
        *rows.columns, "_cuts", "_cuts IS NOT NULL AS _long", "0 AS _slice"
    )
    # Binary search the boundaries for each row's slice, unrolled so that it stays in codegen.
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = f"get(_cuts, _slice + {stride - 1}) <= {sort_key}"
        rows = rows.withColumn(
            "_slice", F.expr(f"_slice + IF({reached_boundary}, {stride}, 0)")
        )
    return rows.drop("_cuts")
