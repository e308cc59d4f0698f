"""Simple linear regression by ordinary least squares."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.functions.measures import double


class Line(NamedTuple):
    """A fitted regression line. Both coefficients are ``None`` if there were no observations."""

    slope: float | None
    intercept: float | None

    def at(self, x_col: str) -> Column:
        return double(self.intercept) + double(self.slope) * col(x_col)


def fit_line(points: DataFrame) -> Line:
    """Regress ``y`` on ``x``. If ``x`` is constant, the slope is zero and the intercept is the mean of ``y``."""
    slope, mean_x, mean_y = (
        points.filter("x IS NOT NULL AND y IS NOT NULL")
        .selectExpr("if(min(x) < max(x), regr_slope(y, x), 0D)", "avg(x)", "avg(y)")
        .first()
    )
    return Line(None, None) if mean_y is None else Line(slope, mean_y - slope * mean_x)
