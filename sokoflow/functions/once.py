"""Costly values that several expressions read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value``, worked out once for each row; a select may hold one such column.

    Spark copies a column's expression into whatever reads the column, filters below a shuffle among them, so that one
    JSON text is parsed many times for a row. It does not copy what comes out of a generator.
    """
    return F.explode_outer(F.array(value))


def using(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` worked out once, however often ``result`` mentions it; for use inside an expression."""
    return F.get(F.transform(F.array(value), result), F.lit(0))
