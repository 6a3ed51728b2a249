"""Tests that stratified sampling respects the size limit without shuffling entire classes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tests.history import recorded
from wattledger.llm.sampling import sample_per_class


def test_downsamples_large_class_and_keeps_all_rows_of_small_class(spark):
    label_col = when(col("id") < 40, "small").when(col("id") >= 50, "large")
    df = spark.range(0, 100_050, numPartitions=2).select(
        col("id").alias("doc_id"), label_col
    )
    with recorded(spark) as history:
        sample_pdf = sample_per_class(
            df.toDF("doc_id", "label"), "label", size=1000
        ).toPandas()
    class_counts = sample_pdf.label.value_counts()
    assert class_counts["small"] == 40 and 950 < class_counts["large"] <= 1000
    total_weights = sample_pdf.groupby("label").weight.sum().to_dict()
    assert total_weights == pytest.approx({"small": 40, "large": 100_000})
    assert sum(history.shuffled_rows) < 2000
