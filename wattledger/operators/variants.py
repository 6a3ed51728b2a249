"""Helpers for computing standard power curve metrics alongside recalibrated ones.

A curve changes values but never which rows are joined or grouped. When an operator's input has the
`standard_` variant of a metric, it computes the `standard_` variants of its outputs in the same
joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STANDARD_PREFIX = "standard_"


def get_variant_prefixes(df: DataFrame, metric_col: str) -> list[str]:
    """Return the prefixes of `metric_col`: the empty one, plus `standard_` if that column exists."""
    return ["", STANDARD_PREFIX] if STANDARD_PREFIX + metric_col in df.columns else [""]
