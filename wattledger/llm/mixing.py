"""Sample a corpus to target mixture weights using iterative proportional fitting on DataFrames.

Token counts are aggregated per cell, such as a (source, language, topic) combination. Each cell's
sampling probability is rescaled to match each marginal in turn until convergence, and documents are
then sampled with their cell's probability. Probabilities are capped at 1, so no document is
repeated: other cells compensate for a cell that is already fully sampled.

Null is treated as a regular value in a marginal. A null or zero token count is treated as 1, and
large counts are not capped. Rows with the same `doc_id` get the same random draw. Empty input
produces empty output.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from wattledger.llm.columns import WHITESPACE, uniform, row_as_struct
from wattledger.operators.relational import null_safe_lookup_join
from wattledger.session import materialise, materialised

TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# Warn when a marginal deviates from its target by more than this fraction.
DEVIATION_WARNING_THRESHOLD = 0.02

# Cap the scaling factor to prevent overflow when a cell can never reach its target.
MAX_SCALING_FACTOR = 1e12

# Keywords for coarse topic classification, in priority order (most distinctive topic first).
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright"),
    "technical": ("://", "=", "{"),
    "correspondence": ("@", "Dear "),
}


class TargetsMissed(UserWarning):
    """Warning issued when the corpus cannot satisfy the requested mixture."""


@dataclass(frozen=True, eq=False)
class Marginal:
    """Target distribution of sampled tokens over the values of `column`.

    If `weights` is set, tokens are allocated proportionally and values without a weight are
    excluded. Otherwise each value's token count is raised to `power`: 1 preserves the original
    distribution and 0 makes it uniform.
    """

    column: Column
    weights: Mapping[str | None, float] | None = None
    power: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the weight of `value`, given its total number of `tokens` in the corpus."""
        if self.weights is None:
            return F.pow(tokens, self.power)
        cases = (when(value.eqNullSafe(v), float(w)) for v, w in self.weights.items())
        return coalesce(*cases, lit(0.0))


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, as a proxy when token counts are unavailable."""
    return coalesce(regexp_count(text_col, lit(f"[^{WHITESPACE}]+")), lit(0)).cast(
        "long"
    )


def classify_topic(
    text_col: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `general` if none matches."""
    cases = (
        when(col(text_col).contains(keyword), topic)
        for topic, topic_keywords in keywords.items()
        for keyword in topic_keywords
    )
    return coalesce(*cases, lit("general"))


def tempered_marginals(topics: Column) -> list[Marginal]:
    """Return the default marginals, which flatten source shares most and topic shares least."""
    return [
        Marginal(col("source"), power=0.5),
        Marginal(col("lang"), power=0.7),
        Marginal(topics, power=0.9),
    ]


def mark_sample(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    keep: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add `probability` and `sampled` columns, replacing existing columns with those names.

    In expectation, the sample contains the fraction `keep` of all `tokens`. If the marginals cannot
    all be satisfied, return a best-effort result and issue a `TargetsMissed` warning.
    """
    marked_df = _draw_sample(documents, marginals, tokens, keep, seed)
    row = col("row").withField("probability", col("probability"))
    return marked_df.select(
        row.withField("sampled", col("sampled")).alias("row")
    ).select("row.*")


def sample_to_targets(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    keep: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `mark_sample` flags as sampled, with the input columns unchanged."""
    return (
        _draw_sample(documents, marginals, tokens, keep, seed)
        .filter("sampled")
        .select("row.*")
    )


def _draw_sample(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    keep: float,
    seed: int,
) -> DataFrame:
    if not 0 < keep <= 1:
        raise ValueError(f"keep must be above 0 and at most 1, not {keep}")
    axes = {f"axis{i}": marginal for i, marginal in enumerate(marginals)}
    keyed_df = documents.select(
        *(marginal.column.alias(axis) for axis, marginal in axes.items()),
        greatest(tokens, lit(1)).alias("tokens"),
        uniform("doc_id", seed).alias("draw"),
        row_as_struct(),
    )
    cells = _rake_probabilities(
        keyed_df.groupBy(*axes).agg(F.sum("tokens").alias("tokens")), axes, keep
    )
    joined_df = null_safe_lookup_join(keyed_df, cells, list(axes))
    return joined_df.withColumn("sampled", col("draw") < col("probability"))


@materialised
def _rake_probabilities(
    cells: DataFrame, axes: Mapping[str, Marginal], keep: float
) -> DataFrame:
    """Compute each cell's sampling `probability` by iterative proportional fitting (raking)."""
    cells = materialise(cells.withColumn("factor", lit(float(keep))))
    targets = {
        axis: materialise(_compute_token_targets(cells, axis, marginal, keep))
        for axis, marginal in axes.items()
    }
    probability = least("factor", lit(1.0))
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumns({"previous": probability, "miss": lit(0.0)})
        for axis in axes:
            expected_df = cells.groupBy(axis).agg(
                F.sum(col("tokens") * probability).alias("got")
            )
            ratios_df = null_safe_lookup_join(
                expected_df, targets[axis], [axis]
            ).select(
                axis, coalesce(try_divide("target", "got"), lit(1.0)).alias("ratio")
            )
            rescaled_df = null_safe_lookup_join(cells, ratios_df, [axis]).withColumns(
                {
                    "factor": least(
                        col("factor") * col("ratio"), lit(MAX_SCALING_FACTOR)
                    ),
                    "miss": greatest("miss", F.abs(col("ratio") - 1)),
                }
            )
            cells = materialise(rescaled_df.drop("ratio"))
        relative_change = F.abs(try_divide(probability, "previous") - 1)
        max_change, max_deviation = (
            cells.agg(F.max(relative_change), F.max("miss")).fillna(0).first()
        )
        if min(max_change, max_deviation) < TOLERANCE:
            break
    if max_deviation > DEVIATION_WARNING_THRESHOLD:
        warnings.warn(
            f"a marginal is missed by {max_deviation:.0%}", TargetsMissed, stacklevel=2
        )
    return cells.select(*axes, probability.alias("probability"))


def _compute_token_targets(
    cells: DataFrame, axis: str, marginal: Marginal, keep: float
) -> DataFrame:
    """Compute the target number of sampled tokens for each value of an axis."""
    totals_df = cells.groupBy(axis).agg(F.sum("tokens").alias("tokens"))
    weight = marginal.weight(col(axis), col("tokens"))
    tokens_per_weight = totals_df.agg(
        try_divide(keep * F.sum("tokens"), F.sum(weight))
    ).scalar()
    return totals_df.select(
        axis, coalesce(weight * tokens_per_weight, lit(0.0)).alias("target")
    )
