"""Language identification with unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the sum over all
its segmentations, which the forward algorithm computes without enumerating them (Kudo, 2018).
Training uses expectation maximisation (EM) on the same lattices, with one Spark aggregation per
iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattledger.llm.batches import (
    EncodedWords,
    from_binary,
    map_text_batches,
    segment_ids,
    concat_ranges,
    iter_key_runs,
    slice_by_bytes,
)
from wattledger.llm.columns import text_or_empty
from wattledger.llm.sampling import sample_per_class
from wattledger.llm.tokenization import TokenizerFile
from wattledger.session import materialise, scratch_scope

UNDETERMINED = "und"

# Longer words are scored in spans of this many bytes so that probabilities do not underflow.
SPAN_BYTES = 32

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 1e-3

# Limit on the number of values in one lattice (bytes times languages).
LATTICE_VALUES = 1 << 24


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of vocabulary pieces. Node `n + 1` is a child of node `edges[n] // 256`."""

    edges: np.ndarray
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> PieceTrie:
        """Build a trie from the vocabulary plus all single bytes, so any word can be segmented."""
        pieces = sorted(
            {*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        edges = [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        node_piece_ids = [piece_ids.get(prefix, -1) for prefix in prefixes]
        return cls(np.array(edges), np.array(node_piece_ids), len(pieces))


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and arcs are pieces.

    `arcs` holds groups of (start nodes, end nodes, piece ids), ordered from left to right.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = from_binary(pc.utf8_replace_slice(words, 0, 0, " "))
        span_counts = -(-np.diff(offsets) // SPAN_BYTES)
        self.word = segment_ids(span_counts)
        starts = offsets[self.word] + concat_ranges(0, span_counts) * SPAN_BYTES
        ends = np.minimum(starts + SPAN_BYTES, offsets[self.word + 1])
        self.first = starts + np.arange(len(starts))
        self.last = ends + np.arange(len(ends))
        self.arcs = []
        for shift in range(SPAN_BYTES):
            spans = np.flatnonzero(starts + shift < ends)
            pos = starts[spans] + shift
            trie_node = np.zeros(len(spans), np.int64)
            while len(spans):
                edge_key = trie_node * 256 + data[pos]
                trie_node = np.searchsorted(trie.edges, edge_key, "right")
                pos = pos + 1
                has_edge = trie.edges[trie_node - 1] == edge_key
                piece = trie.pieces[trie_node]
                matched = np.flatnonzero(has_edge & (piece >= 0))
                matched_spans = spans[matched]
                self.arcs.append(
                    (
                        self.first[matched_spans] + shift,
                        pos[matched] + matched_spans,
                        piece[matched],
                    )
                )
                active = np.flatnonzero(has_edge & (pos < ends[spans]))
                spans = spans[active]
                pos = pos[active]
                trie_node = trie_node[active]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each node's forward probability within its span, summed over segmentations."""
        alpha = np.zeros((self.last[-1] + 1, *probabilities.shape[1:]))
        alpha[self.first] = 1
        for start, end, piece in self.arcs:
            alpha[end] += alpha[start] * probabilities[piece]
        return alpha

    def expected_uses(
        self, probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for one language, weighting the words by `counts`."""
        alpha = self.forward(probabilities)
        beta = np.zeros_like(alpha)
        expected_counts = np.zeros_like(probabilities)
        beta[self.last] = counts[self.word] / alpha[self.last]
        for start, end, piece in reversed(self.arcs):
            arc_beta = beta[end] * probabilities[piece]
            beta[start] += arc_beta
            np.add.at(expected_counts, piece, alpha[start] * arc_beta)
        return expected_counts


@dataclass(frozen=True)
class LanguageModel:
    """Unigram piece `probabilities`, with one column for each of the `languages`."""

    tree: PieceTrie
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and the expected fraction of letters in it."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            words = EncodedWords.of_letters(texts.filter(has_letters))
            text_ids, log_probs = segment_ids(words.counts), self.log_likelihoods(
                words.distinct
            )
            posteriors = np.exp(
                log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
            )
            letter_counts = (
                posteriors * pc.utf8_length(words.distinct).to_numpy()[:, None]
            )
            log_probs, letter_counts = (
                np.stack(
                    [
                        np.bincount(text_ids, column[words.index])
                        for column in per_word.T
                    ],
                    axis=1,
                )
                for per_word in (log_probs, letter_counts)
            )
            best = log_probs.argmax(axis=1)
            labels[has_letters] = np.array(self.languages)[best]
            scores[has_letters] = letter_counts[
                np.arange(len(best)), best
            ] / letter_counts.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["name", "score"]
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language."""
        log_probs = np.zeros((len(words), len(self.languages)))
        for chunk in slice_by_bytes(
            words, LATTICE_VALUES // max(len(self.languages), 4)
        ):
            lattice = Lattice(self.tree, words[chunk])
            span_log_probs = np.log(lattice.forward(self.probabilities)[lattice.last])
            np.add.at(log_probs[chunk], lattice.word, span_log_probs)
        return log_probs


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: TokenizerFile,
    documents_per_language: int = 5000,
    iterations: int = 4,
) -> LanguageModel:
    """Train on `text` and `lang`, sampling at most `documents_per_language` rows per language.

    `vocabulary` is a `.tiktoken` file. Rows with no language or no letters do not contribute, and
    duplicate rows are counted each time. With no usable training data, the model has no languages.
    """
    training_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), text_or_empty()
    )
    with scratch_scope(labelled_df.sparkSession):
        words = materialise(
            _count_words(sample_per_class(training_df, "lang", documents_per_language))
        )
        languages = tuple(
            sorted(lang for (lang,) in words.select("lang").distinct().collect())
        )
        trie = PieceTrie.of(vocabulary.ranks())
        model = LanguageModel(
            trie, languages, np.full((trie.size, len(languages)), 1 / trie.size)
        )
        for _ in range(iterations if languages else 0):
            model = _run_em_step(model, words)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and a `score` in [0, 1] for each row.

    Predictions use the full text. The score is the fraction of the text in the predicted language,
    so it is low for mixed or ambiguous text. Null text and text without letters get `und` and 0, as
    does all text if the model has no languages. Ties are broken alphabetically. Duplicate rows each
    get a prediction, other columns are ignored, and empty input produces empty output.
    """
    return documents.select(
        "doc_id", _predict_language(model).alias("language")
    ).select("doc_id", col("language.name").alias("lang_pred"), "language.score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are returned unchanged.
    """
    prediction = _predict_language(model)
    is_allowed = prediction["name"].isin(
        list(model.languages if languages is None else languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(model: LanguageModel) -> Column:
    return map_text_batches(lambda: model.predict, "name string, score double")


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_bytes(texts):
                    words = EncodedWords.of_letters(texts[chunk])
                    langs = pa.repeat(lang, len(words.distinct))
                    counts = np.bincount(words.index)
                    yield pa.record_batch(
                        [langs, words.distinct, counts], ["lang", "word", "n"]
                    )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "lang string, word string, n long"
    )
    totals_df = partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return totals_df.sortWithinPartitions("lang", "word")


def _run_em_step(model: LanguageModel, words: DataFrame) -> LanguageModel:
    """Run one EM iteration, re-estimating piece probabilities from their expected counts."""

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.probabilities)
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            for run in iter_key_runs(lang_ids):
                lang_id = lang_ids[run.start]
                counts[:, lang_id] += Lattice(
                    model.tree, batch["word"][run]
                ).expected_uses(
                    model.probabilities[:, lang_id], batch["n"][run].to_numpy()
                )
        nonzero_idx = np.nonzero(counts)
        yield pa.record_batch(
            [*nonzero_idx, counts[nonzero_idx]], ["piece", "language", "uses"]
        )

    partial_counts_df = words.mapInArrow(
        compute_expected_counts, "piece long, language long, uses double"
    )
    piece_ids, lang_ids, totals = (
        partial_counts_df.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    counts = np.zeros_like(model.probabilities)
    counts[piece_ids.to_numpy(), lang_ids.to_numpy()] = totals.to_numpy()
    frequencies = counts / counts.sum(axis=0)
    return replace(
        model, probabilities=(1 - SMOOTHING) * frequencies + SMOOTHING / model.tree.size
    )
