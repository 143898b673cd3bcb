"""Star schema transformations from raw events to the staging, fact and dimension models.

Each dimension deduplicates its keys before deriving attributes, so only the key columns are read and
shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, month, year

from tillhouse.functions import attributes
from tillhouse.functions.clock import EVENT_DATE_SQL, EVENT_TIME_SQL
from tillhouse.operators.dedup import distinct_keys, distinct_rows
from tillhouse.schema import EVENT_FIELDS, FACT_EVENT

STAGING_COLUMNS = (
    *(name for name in EVENT_FIELDS if name != "event_ts"),
    f"{EVENT_TIME_SQL} AS event_timestamp",
    f"{EVENT_DATE_SQL} AS event_date",
)


def stage(raw_df: DataFrame) -> DataFrame:
    """Convert each raw event's epoch milliseconds to `event_timestamp` and a UTC `event_date`, keeping all rows."""
    return raw_df.selectExpr(*STAGING_COLUMNS)


def fact_rows(staged: DataFrame) -> DataFrame:
    """Map staged events to the fact table schema, keeping all rows."""
    renamed_df = staged.withColumnsRenamed(
        {"event_date": "date_key", "event_timestamp": "event_ts"}
    )
    return renamed_df.select(*FACT_EVENT.names)


def event_fact(staged: DataFrame, ids_are_unique: bool = False) -> DataFrame:
    """Return one fact row per distinct staged event. If `ids_are_unique`, rows with an id skip the shuffle."""
    return distinct_rows(fact_rows(staged), "event_id" if ids_are_unique else None)


def product_dimension(events: DataFrame) -> DataFrame:
    """Return one row per product in `events`, including the unknown product."""
    key = col("product_key")
    return distinct_keys(events, "product_key").select(
        key,
        *attributes.build_prefixed_columns(key, attributes.PRODUCT_PREFIXES),
        attributes.category(key).alias("category"),
        attributes.list_price(key).alias("price"),
    )


def date_dimension(staged: DataFrame) -> DataFrame:
    """Return one row per date in the staged events, including the unknown date."""
    date = col("event_date")
    weekday = attributes.day_of_week(date)
    return distinct_keys(staged, "event_date").withColumns(
        {
            "year": year(date),
            "month": month(date),
            "day": dayofmonth(date),
            "day_of_week": weekday,
            "day_type": attributes.day_type(weekday),
        }
    )


def current_users(events: DataFrame) -> DataFrame:
    """Return one row per user in `events`, including the unknown user."""
    key = col("user_key")
    return distinct_keys(events, "user_key").select(
        key,
        *attributes.build_prefixed_columns(key, attributes.USER_PREFIXES),
        attributes.segment(key).alias("segment"),
    )
