"""As-of join: match each row with the nearest earlier or later row of the same key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.sequences import (
    RunningAggregate,
    Sequences,
    running_max,
    running_min,
)


def running_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
    slice_rows: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add to each `left` row aggregates over the `right` rows with the same key at or before its `time_col`.

    If `forward` is set, aggregate the rows at or after that time instead. Both inputs must contain `keys` and the
    integer column `time_col`. Keys are compared null-safely, and a null time matches nothing.

    The inputs are unioned into one sequence per key, so the cost is a single sort rather than a per-key cross join.
    Hot keys are split into slices.
    """
    order_by = ("_time", "_is_probe", "_tie")

    def add_sort_columns(df: DataFrame, is_probe: bool) -> DataFrame:
        sort_exprs = (
            -col(time_col) if forward else col(time_col),
            lit(is_probe),
            F.hash(*df.columns),
        )
        return df.withColumns(dict(zip(order_by, sort_exprs)))

    values_df = add_sort_columns(right.where(col(time_col).isNotNull()), False).select(
        *keys, *order_by, *(agg.value.alias(name) for name, agg in columns.items())
    )
    combined_df = add_sort_columns(left, True).unionByName(
        values_df, allowMissingColumns=True
    )
    aggregates = {name: replace(agg, value=col(name)) for name, agg in columns.items()}
    sequences = Sequences.of(combined_df, keys, order_by, slice_rows)
    return sequences.with_running(**aggregates).rows.where("_is_probe").drop(*order_by)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same key at or before its `time_col`.

    If `forward` is set, match the earliest row at or after that time instead. The match is added as the struct
    `output_col`, which is null if there is none. It contains `time_col` followed by the other non-key columns of
    `right`, which break ties in the same direction.
    """
    match = struct(
        time_col,
        *(column for column in right.columns if column not in (*keys, time_col)),
    )
    nearest = running_min(match) if forward else running_max(match)
    return running_as_of(
        left, right, keys, time_col, forward, slice_rows, **{output_col: nearest}
    )
