"""Quantiles of the beta distribution as column expressions.

Spark has no incomplete beta function, so the density is integrated numerically. On the log-odds scale it is
unimodal and has no singularities, regardless of skew. The sinh-spaced grid is finest at the mode, so the same
number of cells works for sample sizes from two pages to a trillion.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    asinh,
    cosh,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sinh,
    sqrt,
    struct,
    transform,
    when,
)

from riskloom.llm.frames import let

_GRID_CELLS = 128


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the quantile of ``Beta(alpha, beta)`` at ``probability``, with a tolerance of 0.001.

    ``alpha`` and ``beta`` must be positive. They are referenced many times, so they should be plain columns.
    """
    if not 0 < probability < 1:
        raise ValueError("level must be above 0 and below 1")
    stddev = sqrt(1 / alpha + 1 / beta)
    scale = least(stddev, lit(1.0))
    left_span, right_span = (
        asinh((4 * stddev + 10 / shape) / scale) for shape in (alpha, beta)
    )

    def offset_from_mode(grid: Column) -> Column:
        def cell_mass(cell: Column) -> Column:
            midpoint = grid.first + (cell + 0.5) * grid.step
            return cosh(midpoint) * let(
                grid.scale * sinh(midpoint), lambda x: _relative_density(alpha, beta, x)
            )

        masses = transform(sequence(lit(0), lit(_GRID_CELLS - 1)), cell_mass)
        return grid.scale * sinh(
            grid.first
            + grid.step
            * let(masses, lambda cells: _quantile_cell_position(cells, probability))
        )

    grid = struct(
        scale.alias("scale"),
        (-left_span).alias("first"),
        ((left_span + right_span) / _GRID_CELLS).alias("step"),
    )
    return alpha / (alpha + beta * exp(-let(grid, offset_from_mode)))


def _relative_density(alpha: Column, beta: Column, offset: Column) -> Column:
    """Return the log-odds density at ``offset`` from the mode, relative to the density at the mode."""

    def tail_density(shape: Column, x: Column) -> Column:
        ratio = least(shape / (alpha + beta), lit(1 - 1e-15))
        return exp(shape * x - (alpha + beta) * log1p(ratio * expm1(x)))

    return when(offset < 0, tail_density(alpha, offset)).otherwise(
        tail_density(beta, -offset)
    )


def _quantile_cell_position(masses: Column, probability: float) -> Column:
    """Return the fractional cell index at which the cumulative share of the total mass reaches ``probability``."""

    def accumulate(acc: Column, mass: Column) -> Column:
        fraction = when(
            acc.missing > 0, acc.missing / greatest(mass, acc.missing)
        ).otherwise(0.0)
        return struct(
            (acc.missing - mass).alias("missing"), (acc.cells + fraction).alias("cells")
        )

    target_mass = probability * aggregate(masses, lit(0.0), add)
    return aggregate(
        masses,
        struct(target_mass.alias("missing"), lit(0.0).alias("cells")),
        accumulate,
    )["cells"]
