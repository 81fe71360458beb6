"""Column expressions that use only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions for methods such as `agg` that have no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]
