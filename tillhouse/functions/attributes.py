"""Business rules for deriving dimension attributes from keys."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, dayofweek, lit, when

from tillhouse.schema import APPAREL, ELECTRONICS, HOME, TOYS, WEEKDAY, WEEKEND

# Each rule is (divisor, remainder, label). The first match applies, and the remainder has the same sign as the key.
CATEGORY_RULES = ((4, 0, ELECTRONICS), (3, 0, APPAREL), (3, 1, HOME))
DEFAULT_CATEGORY = TOYS
SEGMENT_RULES = ((3, 0, "Premium"), (2, 0, "Active"))
DEFAULT_SEGMENT = "New"

# Prefixes prepended to the key to build ids and display names.
PRODUCT_PREFIXES = {"product_id": "PROD-", "product_name": "Product "}
USER_PREFIXES = {"user_id": "USER-", "user_name": "User "}

PRICE_PER_KEY = Decimal("10.0")
SUNDAY, SATURDAY = 0, 6


def _label_by_rules(
    key: Column, rules: tuple[tuple[int, int, str], ...], default: str
) -> Column:
    matches = (
        when(key % divisor == remainder, label) for divisor, remainder, label in rules
    )
    return coalesce(*matches, lit(default))


def category(product_key: Column) -> Column:
    """Derive a product's category from its key. A null key maps to the default category."""
    return _label_by_rules(product_key, CATEGORY_RULES, DEFAULT_CATEGORY)


def segment(user_key: Column) -> Column:
    """Derive a user's segment from their key. A null key maps to the default segment."""
    return _label_by_rules(user_key, SEGMENT_RULES, DEFAULT_SEGMENT)


def build_prefixed_columns(key: Column, prefixes: dict[str, str]) -> list[Column]:
    """Build one aliased column per prefix by concatenating the prefix and the key. A null key gives null."""
    return [
        concat(lit(prefix), key.cast("string")).alias(name)
        for name, prefix in prefixes.items()
    ]


def list_price(product_key: Column) -> Column:
    """Compute a product's list price as a decimal that is exact for every 64-bit key."""
    return (product_key * lit(PRICE_PER_KEY)).cast("decimal(21,1)")


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def day_type(weekday: Column) -> Column:
    """Classify a `day_of_week` number as Weekend or Weekday. Null is treated as a weekday."""
    return when(weekday.isin(SUNDAY, SATURDAY), WEEKEND).otherwise(WEEKDAY)
