"""Power factors and conversions from watts to energy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

Curve = Sequence[tuple[float, float]]

# The standard power curve, as a step function. Each entry holds the step's inclusive upper bound
# of CPU utilisation, in percent, and the fraction of nameplate power drawn at that step.
POWER_CURVE: Curve = (
    (5, 0.30),
    (15, 0.42),
    (25, 0.46),
    (35, 0.51),
    (45, 0.56),
    (55, 0.61),
    (65, 0.68),
    (75, 0.74),
    (85, 0.82),
    (95, 0.91),
    (100, 1.00),
)

WATTS_PER_MEGAWATT = 1e6


def power_factor(cpu_util: Column, curve: Curve = POWER_CURVE) -> Column:
    """Return the fraction of nameplate power drawn at `cpu_util`.

    Returns 0 if `cpu_util` is null or above the curve's highest bound.
    """
    return _lookup_step_value(cpu_util, curve).otherwise(0.0)


def curve_step(cpu_util: Column, curve: Curve = POWER_CURVE) -> Column:
    """Return the upper bound of the curve step that contains `cpu_util`.

    Returns null if `cpu_util` is null or above the curve's highest bound.
    """
    return _lookup_step_value(cpu_util, [(bound, bound) for bound, _ in curve])


def is_valid_percentage(column: str = "cpu_util") -> Column:
    """Check whether a reported CPU utilisation is between 0 and 100 inclusive."""
    return col(column).between(0, 100)


def daily_mwh(watts: Column) -> Column:
    """Return the energy in MWh consumed by drawing `watts` for 24 hours."""
    return watts * 24 / WATTS_PER_MEGAWATT


def interval_mwh(watts: Column, minutes: Column | float) -> Column:
    """Return the energy in MWh consumed by drawing `watts` for `minutes`."""
    return watts * minutes / 60 / WATTS_PER_MEGAWATT


def _lookup_step_value(cpu_util: Column, steps: Curve) -> Column:
    (lowest_bound, lowest_value), *remaining_steps = sorted(steps)
    case_expr = when(cpu_util <= lowest_bound, lowest_value)
    for bound, value in remaining_steps:
        case_expr = case_expr.when(cpu_util <= bound, value)
    return case_expr
