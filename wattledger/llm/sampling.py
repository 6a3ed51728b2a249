"""Stratified sampling of training data with a size limit per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from wattledger.llm.columns import uniform
from wattledger.session import materialise

# Each band contains about 2% as many rows as all preceding bands combined.
BANDS_PER_DOUBLING = 32


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most `size` rows for each non-null value of `label_col`.

    Classes within the limit are kept in full, and larger ones are downsampled to nearly `size`.
    Rows are bucketed into bands by a hash of `doc_id`, and each class contributes as many whole
    bands as fit. Only the band counts are shuffled. The added `weight` column is the inverse of
    the class's sampling rate.
    """
    band = floor(log2(uniform("doc_id", 0) + 2.0**-53) * BANDS_PER_DOUBLING)
    banded_df = df.withColumn("band", band)
    class_window = Window.partitionBy(label_col)
    cutoffs_df = (
        banded_df.groupBy(label_col, "band")
        .count()
        .withColumn("taken", F.sum("count").over(class_window.orderBy("band")))
        .withColumn("weight", F.sum("count").over(class_window) / col("taken"))
        .filter(col("taken") <= size)
        .groupBy(label_col)
        .agg(F.max("band").alias("last_band"), F.min("weight").alias("weight"))
    )
    sample_df = banded_df.join(materialise(cutoffs_df), label_col).filter(
        "band <= last_band"
    )
    return sample_df.select(*df.columns, "weight")
