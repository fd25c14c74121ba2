"""Step functions, written once as data and applied to columns, arrays or single values."""

import operator
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import when

_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Bands:
    """Steps of (comparison, bound, outcome). The first that holds decides, else ``otherwise``."""

    steps: tuple[tuple[str, float, Any], ...]
    otherwise: Any

    def of(self, value: Column) -> Column:
        """The outcome for a column. Null stays null: an unscored row falls in no band."""
        outcome = when(value.isNull(), None)
        for test, bound, result in self.steps:
            outcome = outcome.when(_COMPARISON_OPERATORS[test](value, bound), result)
        return outcome.otherwise(self.otherwise)

    def of_value(self, value: float) -> Any:
        """The outcome for one number."""
        return next(
            (
                result
                for test, bound, result in self.steps
                if _COMPARISON_OPERATORS[test](value, bound)
            ),
            self.otherwise,
        )

    def of_array(self, values: np.ndarray) -> np.ndarray:
        """The outcomes for an array of numbers."""
        holds = [
            _COMPARISON_OPERATORS[test](values, bound) for test, bound, _ in self.steps
        ]
        return np.select(holds, [result for _, _, result in self.steps], self.otherwise)
