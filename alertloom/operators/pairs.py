"""Many-to-many joins that split large groups into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup

TILE_ROWS = 1024


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the row pairs that match on `keys` and meet `condition`, as structs `a` and `b`.

    Intended for pair searches whose inputs are already filtered down to candidate rows.
    Spark detects skew from a join's input size in bytes, so it misses a small group that yields
    many pairs. Here each side of a group is hashed into bands of about `tile_rows` rows, and
    the pairs of bands are distributed across tasks. The join keys must not be null.
    """
    sides = left.selectExpr(*keys, "'a' AS side").union(right.selectExpr(*keys, "'b'"))
    band_counts = (
        f"int(ceil(count_if(side = '{s}') / {tile_rows})) AS bands_{s}" for s in "ab"
    )
    large_groups = (
        sides.groupBy(*keys)
        .agg(*exprs(*band_counts))
        .where("bands_a > 1 OR bands_b > 1")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.select(*keys, F.struct(*df.columns).alias(side))
            .transform(lookup, large_groups, keys, "left")
            .fillna(1, ["bands_a", "bands_b"])
            .where(f"bands_{other_side} > 0")
            .selectExpr(
                *keys,
                side,
                f"pmod(hash({side}), bands_{side}) AS band_{side}",
                f"explode(sequence(0, bands_{other_side} - 1)) AS band_{other_side}",
            )
            .repartition(*keys, "band_a", "band_b")
        )

    pairs = assign_tiles(left, "a", "b").join(
        assign_tiles(right, "b", "a"), [*keys, "band_a", "band_b"]
    )
    return pairs.where(condition).select("a", "b")
