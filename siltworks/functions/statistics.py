"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx

PERCENTILES = (50, 90, 98)
# The relative rank error of an approximate percentile is at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def percentile_columns(column: str, suffix: str) -> list[Column]:
    """Return `p50_<suffix>` etc. from one mergeable sketch. Values are not interpolated."""
    sketch = percentile_approx(column, [p / 100 for p in PERCENTILES], SKETCH_ACCURACY)
    return [sketch[i].alias(f"p{p}_{suffix}") for i, p in enumerate(PERCENTILES)]


def decimal_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double; `avg` would round it to a fixed scale."""
    return expr(f"try_divide(double(sum({column})), count({column}))")
