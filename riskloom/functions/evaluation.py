"""Helpers for controlling how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream operators reuse its result instead of re-evaluating it.

    Predicate pushdown inlines projected expressions into the filter. That repeats expensive work, and
    the plan grows exponentially when each projection references the previous one several times. A filter
    on a generator's output cannot be pushed below it, and this generator emits exactly one row per input row.
    """
    return explode(array(expr))
