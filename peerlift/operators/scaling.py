"""Column statistics, standard scaling and min-max scaling for features.

Statistics are collected as a single row and embedded in query plans as literals, so applying them needs
no join. Null feature values are treated as 0 throughout.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, zeroifnull

from peerlift.schemas import FEATURE_COLUMNS


@dataclass(frozen=True)
class Moments:
    """The mean, population standard deviation and range of a column."""

    mean: float = 0.0
    deviation: float = 0.0
    low: float = 0.0
    high: float = 0.0

    @staticmethod
    def aggregate(name: str, weight: str | None = None) -> Column:
        """Build the (mean, variance, min, max) aggregate for column `name`, to be parsed by `from_row`."""
        value = f"coalesce(double(`{name}`), 0D)"
        if weight is None:
            mean = f"avg({value})"
            variance = f"var_pop({value})"
        else:
            mean = f"sum({value} * `{weight}`) / sum(`{weight}`)"
            variance = f"sum({value} * {value} * `{weight}`) / sum(`{weight}`) - pow({mean}, 2)"
        return expr(f"struct({mean}, {variance}, min({value}), max({value}))").alias(
            name
        )

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Parse the result of `aggregate`.

        Constant columns are detected by min == max, because rounding error can leave a nonzero variance.
        """
        mean, variance, low, high = row
        if low is None:
            return cls()
        if low == high:
            return cls(low, 0.0, low, high)
        return cls(mean, math.sqrt(max(variance, 0.0)), low, high)


def compute_column_moments(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, weight: str | None = None
) -> dict[str, Moments]:
    """Compute the moments of `columns` in one pass. `weight` names an optional frequency weight column."""
    row = df.agg(*[Moments.aggregate(name, weight) for name in columns]).first()
    return {name: Moments.from_row(row[name]) for name in columns}


@dataclass(frozen=True)
class Scaler:
    """Scales each of `columns` as (value - offset) / unit. Constant columns use a unit of 1."""

    columns: tuple[str, ...]
    offsets: tuple[float, ...]
    units: tuple[float, ...]

    @classmethod
    def standard(
        cls, df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
    ) -> Scaler:
        """Fit a scaler that maps `df` to mean 0 and population standard deviation 1."""
        moments = compute_column_moments(df, columns).values()
        return cls(
            tuple(columns),
            tuple(m.mean for m in moments),
            tuple(m.deviation or 1.0 for m in moments),
        )

    @classmethod
    def min_max(
        cls,
        points: Sequence[Row | Mapping[str, float]],
        columns: Sequence[str] = FEATURE_COLUMNS,
    ) -> Scaler:
        """Fit a scaler that maps `points` to [0, 1]. Values outside the fitted range are not clipped."""
        lows = [min((point[name] for point in points), default=0.0) for name in columns]
        highs = [
            max((point[name] for point in points), default=0.0) for name in columns
        ]
        return cls(
            tuple(columns),
            tuple(lows),
            tuple(high - low or 1.0 for low, high in zip(lows, highs)),
        )

    def repeatable(self) -> Scaler:
        """Return a copy rounded to 12 significant digits, because the last few depend on summation order."""
        offsets, units = (
            tuple(float(f"{value:.12g}") for value in values)
            for values in (self.offsets, self.units)
        )
        return Scaler(self.columns, offsets, units)

    def scale(self, df: DataFrame) -> DataFrame:
        scaled = {
            name: (zeroifnull(name) - offset) / unit
            for name, offset, unit in zip(self.columns, self.offsets, self.units)
        }
        return df.withColumns(scaled)

    def scale_point(self, point: Sequence[float]) -> tuple[float, ...]:
        return tuple(
            (value - offset) / unit
            for value, offset, unit in zip(point, self.offsets, self.units)
        )

    def unscale_point(self, point: Sequence[float]) -> tuple[float, ...]:
        return tuple(
            value * unit + offset
            for value, offset, unit in zip(point, self.offsets, self.units)
        )


def standardize(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace `columns` with their z-scores, using the population standard deviation."""
    return Scaler.standard(df, columns).scale(df)
