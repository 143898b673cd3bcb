"""Skew-resistant ordered window functions.

``Window.partitionBy(user)`` sends all of a user's rows to one task, and the guest account alone can be a
third of the table. `Sequences` range-partitions each hot key into slices of roughly equal size, evaluates the
window per slice, and joins in one row of carry-over state from the preceding slices. Sampling only determines
the slice boundaries: every row is processed, and the result matches that of a regular window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode_outer,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.session import SLICE_ROWS, get_setting, get_shuffle_partitions

# Caps the size of the sample, the boundary list and every broadcast in this module, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
SLICES_PER_TASK = 8

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from a key's first row through the current row. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda acc, current: coalesce(acc + current, acc, current)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class _SliceBoundaries:
    """A sorted array literal of `count` slice start positions, each a struct of the key and ordering columns."""

    positions: Column
    count: int

    def __getitem__(self, index: Column) -> Column:
        return get(self.positions, index)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted ascending by `order_by`. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_rows: int | None = None,
    ) -> "Sequences":
        """Sample `df` to detect hot keys and split them into slices. With no `keys`, all rows form one sequence.

        Rows that tie on `order_by` stay in the same slice, so end it with a tiebreaker column. `df` is evaluated
        more than once; materialize it first if it is expensive, contains floating-point sums, or comes from a
        join on the keys, whose partitioning Spark would reuse. For wide or expensive rows, use `slice_rows` to
        lower the minimum slice size below the session setting.
        """
        default_rows = get_setting(df.sparkSession, SLICE_ROWS)
        bounds = _find_slice_boundaries(
            df, keys, order_by, min(slice_rows or default_rows, default_rows)
        )
        return cls(
            _number_slices(df, keys, order_by, bounds) if bounds else df,
            tuple(keys),
            tuple(order_by),
            bounds,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_resumes", "_continues")

    def where(self, condition: Column) -> "Sequences":
        """Filter rows. Subsequent operations treat the remaining rows as adjacent."""
        return replace(self, _rows=self._rows.where(condition))

    def with_column(self, name: str, value: Column) -> "Sequences":
        """Add a column computed from a row-level expression."""
        return replace(self, _rows=self._rows.withColumn(name, value))

    def with_previous(self, name: str, *columns: str) -> "Sequences":
        """Add a struct column `name` with `columns` from the previous row, or null for a key's first row."""
        value = struct(*columns)
        df = self._rows.withColumn(name, lag(value).over(self._window()))
        if self._cuts:
            last_row = running_max(struct(struct(*self._order), value.alias("value")))
            df = self._join_carried(df, {name: last_row})
            df = df.withColumn(
                name, coalesce(name, col("_carried")[name]["value"])
            ).drop("_carried")
        return replace(self, _rows=df)

    def with_running(self, **columns: RunningAggregate) -> "Sequences":
        """Add running aggregates under the given column names."""
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in columns.items()
            }
        )
        if self._cuts:
            combined = {
                name: agg.combine(col("_carried")[name], col(name))
                for name, agg in columns.items()
            }
            df = self._join_carried(df, columns).withColumns(combined).drop("_carried")
        return replace(self, _rows=df)

    def _window(self) -> WindowSpec:
        # `_continues` is determined by the key and slice. Partitioning by it lets Spark push a later
        # carry-over filter below the window.
        slice_cols = ("_slice", "_continues") if self._cuts else ()
        return Window.partitionBy(*self._keys, *slice_cols).orderBy(*self._order)

    def _join_carried(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Add a `_carried` struct with the aggregates for the row's key over all preceding slices."""
        values_df = self._rows.where("_continues").select(
            *self._keys,
            "_slice",
            *(agg.value.alias(name) for name, agg in columns.items()),
        )
        values_df = values_df.where(
            reduce(or_, (col(name).isNotNull() for name in columns))
        )

        # Add a placeholder row per boundary so that slices with no values still propagate earlier aggregates.
        slice_id = col("id").cast("int")
        placeholders_df = df.sparkSession.range(
            self._cuts.count, numPartitions=1
        ).select(
            *(self._cuts[slice_id][key].alias(key) for key in self._keys),
            slice_id.alias("_slice"),
        )
        per_slice_df = (
            values_df.unionByName(placeholders_df, allowMissingColumns=True)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(agg.aggregate(col(name)).alias(name) for name, agg in columns.items())
            )
        )
        running_window = Window.partitionBy(*self._keys).orderBy("_slice")
        totals = (
            agg.aggregate(col(name)).over(running_window).alias(name)
            for name, agg in columns.items()
        )
        carry_over_df = per_slice_df.select(
            (col("_slice") + 1).alias("_resumes"), struct(*totals).alias("_carried")
        )
        return df.join(broadcast(carry_over_df), "_resumes", "left")


def _same_key(left: Column, right: Column, keys: Sequence[str]) -> Column:
    return reduce(
        and_, (left[key].eqNullSafe(right[key]) for key in keys), left.isNotNull()
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> _SliceBoundaries | None:
    """Return evenly spaced boundaries within keys larger than one slice, or None if there are no such keys."""
    spark = df.sparkSession
    max_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    positions_df = df.select(struct(*keys, *order_by).alias("position"))

    # The sampling rate prevents tiny slices; keeping one row per hash bucket caps the number of slices.
    position_hash = xxhash64("position")
    sample_df = (
        positions_df.sample(min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0)
        .groupBy(pmod(position_hash, lit(SAMPLES_PER_SLICE * max_slices)))
        .agg(min_by("position", position_hash).alias("position"))
        .agg(sort_array(collect_list("position")).alias("sorted"))
    )

    def is_slice_boundary(position: Column, index: Column) -> Column:
        slice_start = get("sorted", index - SAMPLES_PER_SLICE)
        return (index % SAMPLES_PER_SLICE == 0) & _same_key(slice_start, position, keys)

    bounds_json = sample_df.select(
        to_json(F.filter("sorted", is_slice_boundary), _TIMESTAMP_OPTIONS)
    ).first()[0]
    count = len(json.loads(bounds_json))
    if not count:
        return None
    return _SliceBoundaries(
        from_json(
            lit(bounds_json),
            ArrayType(positions_df.schema["position"].dataType),
            _TIMESTAMP_OPTIONS,
        ),
        count,
    )


def _number_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bounds: _SliceBoundaries,
) -> DataFrame:
    """Assign each row a `_slice` id and flag rows whose key extends into an adjacent slice."""
    position = struct(*keys, *order_by)
    slice_id = col("_slice")

    # Binary search for the number of boundaries at or before the row, using one projection per step.
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(bounds.count.bit_length())):
        candidate = slice_id + (1 << bit)
        df = df.withColumn(
            "_slice",
            when(bounds[candidate - 1] <= position, candidate).otherwise(slice_id),
        )
    # The generator blocks predicate pushdown, which would triple a filter expression's size at each search step.
    df = df.withColumn("_slice", explode_outer(array(slice_id)))
    return df.withColumns(
        {
            "_resumes": when(_same_key(bounds[slice_id - 1], position, keys), slice_id),
            "_continues": _same_key(bounds[slice_id], position, keys),
        }
    )
