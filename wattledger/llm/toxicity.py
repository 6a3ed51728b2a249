"""Toxicity classification based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on
non-toxic text. A window is flagged if the toxic dictionary saves at least a threshold number of
bytes, and logistic regression maps the flagged window counts to a probability. The threshold and
regression are calibrated by cross-validation, on texts held out from each fold's dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from wattledger.llm.batches import (
    map_text_batches,
    slice_by_bytes,
    segment_sums,
    to_list_array,
)
from wattledger.llm.columns import text_or_empty
from wattledger.llm.dictionaries import MIN_CLASS_RATIO, CompressionDictionaries, stems
from wattledger.llm.sampling import sample_per_class
from wattledger.operators.relational import first_per_key
from wattledger.session import materialise, scratch_scope

NUM_FOLDS = 5
THRESHOLDS = (1, 2, 3, 4, 6, 8)

# Maximum number of candidate stems passed to dictionary training.
MAX_CANDIDATE_STEMS = 20_000

# L2 regularisation strength for the intercept and each feature.
L2_PENALTIES = (0.001, 0.1, 0.1, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the byte savings that flag a window, and the regression `weights`."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity probability, flagged window count and total window count."""
        savings, window_counts = self.dictionaries.savings(texts)
        flagged_counts = segment_sums(savings >= self.threshold, window_counts)
        score = _sigmoid(_build_features(flagged_counts, window_counts) @ self.weights)
        field_names = ["score", "flagged_windows", "windows"]
        return pa.StructArray.from_arrays(
            [score, flagged_counts, window_counts], field_names
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 5000
) -> ToxicityModel:
    """Fit a model on at most `examples_per_class` documents from each class, toxic and non-toxic.

    `labels` has columns `doc_id` and `toxic` (1 or 0); rows with a null in either are dropped. An
    ID or text with conflicting labels is deduplicated and treated as toxic. Without any toxic
    examples, the model classifies everything as non-toxic.
    """
    with scratch_scope(documents.sparkSession):
        examples = materialise(
            _sample_training_examples(documents, labels, examples_per_class)
        )
        metadata = examples.drop("text").toArrow().sort_by("key")
        keys, is_toxic, fold, sample_weight = (
            metadata[name].to_numpy() for name in ("key", "is_toxic", "fold", "weight")
        )
        stem_index = _build_stem_index(examples, keys, is_toxic)
        fold_dictionaries = [
            CompressionDictionaries.train(stem_index, is_toxic, fold != held_out)
            for held_out in range(NUM_FOLDS)
        ]
        flagged_counts, window_counts = _count_flags_out_of_fold(
            examples, fold_dictionaries
        )
    fits = [
        _fit_logistic_regression(
            _build_features(counts, window_counts), is_toxic, sample_weight
        )
        for counts in flagged_counts.T
    ]
    best_idx = np.argmin([loss for loss, _ in fits])
    dictionaries = CompressionDictionaries.train(
        stem_index, is_toxic, np.ones_like(is_toxic)
    )
    return ToxicityModel(dictionaries, THRESHOLDS[best_idx], fits[best_idx][1])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, `score`, `predicted`, `flagged_windows` and `windows`.

    `predicted` is 1 when the score is at least `cutoff`. Windows cover the whole text; a null or
    empty text has none and is scored at the model's base rate. Duplicate rows are scored
    separately, extra columns are ignored, and empty input produces empty output.
    """
    prediction = map_text_batches(
        lambda: model.predict, "score double, flagged_windows long, windows long"
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        "verdict.score",
        (col("verdict.score") >= cutoff).cast("int").alias("predicted"),
        "verdict.flagged_windows",
        "verdict.windows",
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample deduplicated texts, each with a `key`, label, `fold` and inverse sampling `weight`."""
    doc_labels = materialise(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("is_toxic"))
    )
    sampled_labels = broadcast(
        sample_per_class(doc_labels, "is_toxic", examples_per_class)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(text_or_empty(), "is_toxic", "weight")
        .withColumn("key", xxhash64("text"))
    )
    deduplicated = first_per_key(texts, ["key"], [desc("is_toxic")])
    return deduplicated.withColumn("fold", pmod("key", lit(NUM_FOLDS)))


def _build_stem_index(
    examples: DataFrame, keys: np.ndarray, is_toxic: np.ndarray
) -> dict[bytes, np.ndarray]:
    """Build an inverted index from class-discriminative stems to their texts' positions in `keys`."""
    stems_col = map_text_batches(lambda: stems, "array<binary>").alias("stems")
    stemmed = materialise(examples.select("key", "is_toxic", stems_col))
    occurrences = stemmed.select("key", "is_toxic", explode("stems").alias("stem"))
    prior_odds = float((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
    toxic_count = count_if("is_toxic")
    non_toxic_count = count_if(~col("is_toxic"))
    class_ratio = greatest(
        toxic_count / (non_toxic_count + 0.5) / prior_odds,
        non_toxic_count / (toxic_count + 0.5) * prior_odds,
    )
    # Use a lower ratio threshold than training does, to limit leakage from any held-out fold.
    candidates = (
        occurrences.groupBy("stem")
        .agg(class_ratio.alias("lean"), count("*").alias("texts"))
        .filter((col("texts") > 1) & (col("lean") >= MIN_CLASS_RATIO / 4))
        .orderBy(desc("lean"), "stem")
        .limit(MAX_CANDIDATE_STEMS)
    )
    postings = (
        occurrences.join(broadcast(candidates), "stem")
        .groupBy("stem")
        .agg(collect_list("key"))
    )
    return {
        stem.as_py(): np.searchsorted(keys, text_keys.values.to_numpy())
        for stem, text_keys in zip(*postings.toArrow().columns)
    }


def _count_flags_out_of_fold(
    examples: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's flagged window count per threshold and total windows, sorted by `key`."""

    def count_flags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            for fold in sub_batch["fold"].unique().to_pylist():
                fold_rows = sub_batch.filter(sub_batch["fold"].to_numpy() == fold)
                savings, window_counts = fold_dictionaries[fold].savings(
                    fold_rows["text"]
                )
                flagged_counts = np.stack(
                    [
                        segment_sums(savings >= threshold, window_counts)
                        for threshold in THRESHOLDS
                    ],
                    1,
                )
                flagged_lists = to_list_array(
                    flagged_counts.ravel(), np.full(len(fold_rows), len(THRESHOLDS))
                )
                yield pa.record_batch(
                    [fold_rows["key"], flagged_lists, window_counts],
                    ["key", "flagged", "windows"],
                )

    counts_df = examples.mapInArrow(
        count_flags, "key long, flagged array<long>, windows long"
    )
    table = counts_df.toArrow().sort_by("key")
    flagged_counts = np.array(table["flagged"].to_pylist()).reshape(-1, len(THRESHOLDS))
    return flagged_counts, table["windows"].to_numpy()


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    density = np.sqrt(flagged_counts / (window_counts + 1))
    return np.stack(
        [
            np.ones(len(window_counts)),
            np.log1p(flagged_counts),
            density,
            np.log1p(window_counts),
        ],
        axis=1,
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return its loss and weights.

    A synthetic empty, non-toxic example is appended so the fit is defined even with no examples.
    """
    features = np.vstack([features, _build_features(np.zeros(1), np.zeros(1))])
    labels = np.append(is_toxic, 0.0)
    sample_weight = np.append(sample_weight, 1.0)
    l2_penalty = np.diag(L2_PENALTIES)
    weights = np.zeros(len(L2_PENALTIES))
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (probs - labels)) + l2_penalty @ weights
        )
        hessian = (
            features.T * (sample_weight * probs * (1 - probs))
        ) @ features + l2_penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.linalg.norm(step), 1)
    return (
        sample_weight @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
