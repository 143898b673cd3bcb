"""Profile stored events and validate them against the producer's rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count_if, lit, rint, when
from pyspark.sql.types import NumericType, StringType, StructField

from tillhouse.functions.measures import is_finite, is_event_type, total
from tillhouse.schema import CART, EVENT_TYPES, PURCHASE

KeyRange = tuple[int, int]

# Expected value ranges (inclusive) for the producer's fields.
USER_KEYS = (1, 1000)
PRODUCT_KEYS = (1, 100)
QUANTITIES = (1, 5)
PURCHASE_AMOUNTS = (10, 500)

CENT_TOLERANCE = 1e-6


def rule_violation_conditions(
    user_keys: KeyRange = USER_KEYS, product_keys: KeyRange = PRODUCT_KEYS
) -> dict[str, Column]:
    """Map each producer rule to its violation condition. A null value violates the rule named after its field."""
    quantity = col("quantity")
    amount = col("amount")
    cents = amount % 1 * 100
    rules = {
        "event_id": col("event_id").isNotNull(),
        "user_key": col("user_key").between(*user_keys),
        "product_key": col("product_key").between(*product_keys),
        "event_type": col("event_type").isin(*EVENT_TYPES),
        "quantity": when(
            is_event_type(CART) | is_event_type(PURCHASE), quantity.between(*QUANTITIES)
        ).otherwise(quantity == 0),
        "amount": when(
            is_event_type(PURCHASE), amount.between(*PURCHASE_AMOUNTS)
        ).otherwise(amount == 0),
        "amount_cents": when(
            is_finite(amount), F.abs(cents - rint(cents)) / 100 <= CENT_TOLERANCE
        ).otherwise(True),
        "event_ts": col("event_ts").isNotNull(),
    }
    return {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}


def count_rule_failures(
    events: DataFrame, violation_conditions: dict[str, Column]
) -> DataFrame:
    """Count the rows that violate each rule in a single pass."""
    counts = events.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        )
    )
    return counts.unpivot([], list(violation_conditions), "rule", "failures")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, plus the min and max finite value or string length.

    Each column is scanned and aggregated separately, which adds up to one table scan and avoids row expansion.
    """
    return reduce(DataFrame.union, (_profile_column(df, field) for field in df.schema))


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, count = col("value"), col("count")
    if isinstance(field.dataType, StringType):
        metric = char_length(value).cast("double")
    elif isinstance(field.dataType, NumericType):
        metric = when(is_finite(value.cast("double")), value.cast("double"))
    else:
        metric = lit(None).cast("double")
    value_counts = df.groupBy(col(field.name).alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        total(count).alias("row_count"),
        total(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(metric).alias("min_value"),
        F.max(metric).alias("max_value"),
    )
