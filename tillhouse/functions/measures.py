"""Definitions of the business measures, shared by reports, live tables and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.schema import CART, PURCHASE, VIEW

# Output columns of `activity_aggregates`. All are additive across groups.
ACTIVITY_COLUMNS = ("events", "views", "carts", "purchases", "revenue")


def is_event_type(event_type: str) -> Column:
    """Return whether an event's type exactly matches `event_type`. The result is never null."""
    return col("event_type").eqNullSafe(event_type)


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null if it is null."""
    return F.abs(value) < float("inf")


def total(value: Column) -> Column:
    """Sum `value`, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def revenue(condition: Column | bool = True) -> Column:
    """Return the `revenue` aggregate: the sum of finite purchase amounts over rows matching `condition`."""
    amount = col("amount")
    return total(
        when(is_event_type(PURCHASE) & is_finite(amount) & condition, amount)
    ).alias("revenue")


def activity_aggregates() -> list[Column]:
    """Return aggregates for the total event count, the count per event type and revenue."""
    return [
        count("*").alias("events"),
        count_if(is_event_type(VIEW)).alias("views"),
        count_if(is_event_type(CART)).alias("carts"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        revenue(),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum of each column under its original name, for merging partial aggregates."""
    return [F.sum(name).alias(name) for name in names]
