"""Capture query plans and shuffle metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MAX_QUERIES = 200


@dataclass
class QueryHistory:
    """Physical plans and per-stage shuffle write row counts of the recorded queries."""

    plans: str = ""
    shuffled_rows: list[int] = field(default_factory=list)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[QueryHistory]:
    """Record the queries run inside the block. The yielded history is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    history = QueryHistory()

    def get_latest_executions(limit: int) -> list:
        jvm_context.listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        return _seq_to_list(status_store.executionsList().takeRight(limit))

    def iter_stages(execution) -> Iterator:
        for stage_id in _seq_to_list(execution.stages().toSeq()):
            try:
                yield jvm_context.statusStore().lastStageAttempt(stage_id)
            except Py4JJavaError as error:
                if "No stage with id" not in error.java_exception.toString():
                    raise

    spark.range(1).collect()
    (marker,) = get_latest_executions(1)
    yield history
    for execution in get_latest_executions(MAX_QUERIES):
        if execution.executionId() > marker.executionId():
            history.plans += execution.physicalPlanDescription()
            history.shuffled_rows += [
                stage.shuffleWriteRecords() for stage in iter_stages(execution)
            ]
    # In long sessions, Spark evicts skipped stages first (they wrote nothing), then the oldest.
    assert list(
        iter_stages(marker)
    ), "the session has forgotten stages that ran inside the block"


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
