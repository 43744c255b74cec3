"""Column expressions over ``point``, the array of a customer's scaled features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, array_position, expr


def distances_to(centers: Sequence[Sequence[float]]) -> Column:
    """Return an array of Euclidean distances from ``point`` to each center."""

    def distance(center: Sequence[float]) -> Column:
        squared_diffs = [
            f"pow(point[{axis}] - ({float(value)!r}D), 2)"
            for axis, value in enumerate(center)
        ]
        return expr(f"sqrt({' + '.join(squared_diffs)})")

    return array(*map(distance, centers))


def array_argmin(array_col: str) -> Column:
    """Return the 0-based index of the first occurrence of the minimum in an array column."""
    return (array_position(array_col, array_min(array_col)) - 1).cast("int")


def dot(weights: Sequence[float]) -> Column:
    """Return the dot product of ``point`` and ``weights``."""
    return expr(
        " + ".join(
            f"point[{axis}] * {float(weight)!r}D" for axis, weight in enumerate(weights)
        )
    )


def grid_cell(dimensions: int, width: float) -> Column:
    """Return the integer coordinates of the uniform grid cell containing ``point``."""
    return expr(
        f"array({', '.join(f'floor(point[{axis}] / {width!r}D)' for axis in range(dimensions))})"
    )
