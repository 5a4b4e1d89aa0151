"""Shorthand for building aliased column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions: `df.agg(*named_exprs(n_rows="count(*)"))`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
