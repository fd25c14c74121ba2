"""Rule-based scorecards that produce a score together with its reason codes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, lit, when

from riskloom.functions.numbers import is_true


class Rule(NamedTuple):
    """A named SQL condition and its point value. A condition that is null due to missing data does not match."""

    name: str
    points: int
    condition: str

    def met(self) -> Column:
        return is_true(expr(self.condition))


def points(rules: Sequence[Rule]) -> Column:
    """Sum the points of all matching rules."""
    return sum((rule.met().cast("int") * rule.points for rule in rules), lit(0))


def reasons(rules: Sequence[Rule]) -> Column:
    """Return the names of the matching rules, in scorecard order."""
    return array_compact(array(*(when(rule.met(), rule.name) for rule in rules)))
