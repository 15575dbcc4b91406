"""Helpers for naming and reusing column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, so a dot in a CSV header is not parsed as struct field access."""
    return F.col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row.

    Spark would inline a plain expression into every downstream filter on it. Generator output is not
    inlined, and exploding a single-element array yields exactly one row.
    """
    return F.explode(F.array(value))
