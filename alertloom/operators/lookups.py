"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

STREAM_SALT_BUCKETS = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `rows.join(table, on, how)` so that adaptive query execution (AQE) can split hot keys.

    A `table` that Spark measures to be small is broadcast as usual. Otherwise, Spark splits a
    skewed partition only if both sides come straight from a shuffle and nothing downstream relies
    on their partitioning. That rules out the common cases: joining to an aggregate on the same
    key, and grouping by the key afterwards. An extra derived join key forces a dedicated shuffle
    on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_expr = f"xxhash64({', '.join(keys)}) AS _spread"
    left = rows.selectExpr("*", hash_expr)
    right = table.selectExpr("*", hash_expr)
    return left.join(right, ["_spread", *keys], how).drop("_spread")


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str, how: str, salt: str
) -> DataFrame:
    """Run a salted join to handle skew in stateful streams, which run without AQE.

    `rows` are hashed by their `salt` column into a fixed number of buckets, and `table` is
    replicated to each bucket.
    """
    salted = rows.selectExpr("*", f"pmod(hash({salt}), {STREAM_SALT_BUCKETS}) AS _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")
