"""Ranking operators that avoid moving an entire group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.sequences import Sequences, running_sum


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, with a 1-based rank in `place`.

    For `k` up to 1,000, Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`, sorted ascending by `order_by`."""
    return (
        Sequences.of(df, [], order_by)
        .with_running(**{output_col: running_sum(lit(1))})
        .rows
    )
