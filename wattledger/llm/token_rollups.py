"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

An insert adds a document's counts, a delete subtracts them, and an update does both. The totals
are additive, so commit cost depends on the size of the batch and the totals, not of the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from wattledger.llm.batches import map_text_batches
from wattledger.llm.tokenization import Encoder, TokenizerFile
from wattledger.sources import filesystem
from wattledger.sources.store import create_empty_df

GROUP_KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens", "bytes"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


class UnbalancedBatchError(ValueError):
    """Raised when a batch subtracts counts that are not present in the totals."""


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang`, `tokenizer` version, `tokens` and UTF-8 `bytes`.

    Texts are counted without truncation, and null text is treated as empty. Duplicate rows are
    counted separately, extra columns are ignored, and empty input produces empty output.
    """

    def make_token_counter() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(tokenizer)
        return lambda texts: pa.array(encoder.encode(texts)[1])

    return documents.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer"),
        map_text_batches(make_token_counter, "long").alias("tokens"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace `before` with `after`; source, language and tokenizer may change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Versioned token totals stored under `path`. Concurrent writers are not supported.

    Each commit attempt writes a snapshot of the totals to its own directory, then creates an empty
    marker file named after the batch. The attempt is only committed once the marker exists. As a
    result, an interrupted attempt has no effect, retries are idempotent, readers never see a
    partial commit, and earlier snapshots remain readable.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return list(self._log())

    def totals(self, after: str | None = None) -> DataFrame:
        """Return the totals as of batch `after` (default: latest). Null is a valid source or language."""
        commit_log = self._log()
        if after is None and not commit_log:
            return create_empty_df(self.spark, TOTALS_SCHEMA)
        return self._read(
            commit_log[next(reversed(commit_log)) if after is None else after]
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply the deltas and return True, or return False if `batch_id` is already committed.

        Groups whose totals are all zero are dropped. A batch that would leave a negative total, or
        tokens without documents, raises `UnbalancedBatchError` and is not committed.
        """
        commit_log = self._log()
        if batch_id in commit_log:
            return False
        attempt_id = f"{len(commit_log):012d}-{uuid.uuid4().hex}"
        (
            self.totals()
            .unionByName(deltas.select(*GROUP_KEYS, *MEASURES))
            .groupBy(*GROUP_KEYS)
            .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
            .filter("documents != 0 OR tokens != 0 OR bytes != 0")
            .write.parquet(f"{self.path}/totals/{attempt_id}")
        )
        invalid_row = (
            self._read(attempt_id)
            .filter("documents <= 0 OR tokens < 0 OR bytes < 0")
            .first()
        )
        if invalid_row:
            raise UnbalancedBatchError(
                f"batch {batch_id!r} would leave {invalid_row.asDict()}"
            )
        filesystem.touch(
            self.spark, f"{self.path}/log/{attempt_id}={quote(batch_id, safe='')}"
        )
        return True

    def _log(self) -> dict[str, str]:
        """Read the commit log as a mapping from batch ID to attempt ID, in commit order."""
        markers = sorted(filesystem.list_names(self.spark, f"{self.path}/log"))
        return {
            unquote(batch_id): attempt_id
            for attempt_id, batch_id in (marker.split("=") for marker in markers)
        }

    def _read(self, attempt_id: str) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self.path}/totals/{attempt_id}"
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *GROUP_KEYS,
        lit(sign).cast("long").alias("documents"),
        *(
            (sign * coalesce(measure, lit(0))).alias(measure)
            for measure in ("tokens", "bytes")
        ),
    )
