"""Declarative column-level data quality checks. A check passes when it has no violations."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillhouse.functions.measures import total

PASS, FAIL = "pass", "fail"


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of a named relation."""

    relation: str
    column: str

    name: ClassVar[str]

    @abstractmethod
    def is_violated(self) -> Column:
        """Return a predicate that is true when a column value, with row count `n_records`, fails the check."""

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing values with their row counts in `n_records`."""
        return _value_counts(df, self.column).where(self.is_violated())

    def failures(self) -> Column:
        """Return an aggregate expression that counts violations over the column's value counts."""
        return count_if(self.is_violated())


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls are ignored."""

    name: ClassVar[str] = "unique"

    def is_violated(self) -> Column:
        return col(self.column).isNotNull() & (col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value exactly matches one of `values`. Nulls are ignored."""

    values: tuple[object, ...]

    name: ClassVar[str] = "accepted_values"

    def is_violated(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    name: ClassVar[str] = "not_null"

    def is_violated(self) -> Column:
        return col(self.column).isNull()

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows with all their columns."""
        return df.where(self.is_violated())

    def failures(self) -> Column:
        return total(when(self.is_violated(), col("n_records")))


def run_checks(
    relations: Mapping[str, DataFrame],
    checks: Iterable[Check],
    null_or_duplicate_rows: Mapping[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with `relation`, `column_name`, `check_name`, the `failures` count and `status`.

    All checks on a column share a single scan. `null_or_duplicate_rows` optionally maps (relation, column) to a
    precomputed table containing every row where that column is null or duplicated. That table is read instead of
    the full relation when the column has only `Unique` and `NotNull` checks.
    """
    checks_by_column: dict[tuple[str, str], list[Check]] = defaultdict(list)
    for check in checks:
        checks_by_column[check.relation, check.column].append(check)
    if not checks_by_column:
        raise ValueError("there are no checks to run")

    results = []
    for (relation, column), column_checks in checks_by_column.items():
        df = relations[relation]
        if null_or_duplicate_rows and all(
            isinstance(check, Unique | NotNull) for check in column_checks
        ):
            df = null_or_duplicate_rows.get((relation, column), df)
        results.append(_check_column(df, column, column_checks))
    report_df = reduce(DataFrame.unionByName, results)
    return report_df.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise(FAIL)
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))


def _check_column(df: DataFrame, column: str, checks: list[Check]) -> DataFrame:
    if all(isinstance(check, NotNull) for check in checks):
        df = df.where(col(column).isNull())
    results = (
        struct(
            lit(check.relation).alias("relation"),
            lit(column).alias("column_name"),
            lit(check.name).alias("check_name"),
            check.failures().alias("failures"),
        )
        for check in checks
    )
    return (
        _value_counts(df, column)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
    )
