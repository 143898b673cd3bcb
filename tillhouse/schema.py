"""Schemas and categorical values shared by all jobs."""

from pyspark.sql.types import StructType


def struct_of(base: StructType | None = None, /, **columns: str) -> StructType:
    """Build a schema from the fields of `base`, followed by nullable columns given as ``name="type"``."""
    schema = StructType(list(base.fields) if base else [])
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


# Accepted values for event types, product categories and day types.
VIEW, CART, PURCHASE = EVENT_TYPES = ("page_view", "add_to_cart", "purchase")
ELECTRONICS, APPAREL, HOME, TOYS = CATEGORIES = (
    "Electronics",
    "Apparel",
    "Home",
    "Toys",
)
WEEKDAY, WEEKEND = DAY_TYPES = ("Weekday", "Weekend")

# Event schema for both message payloads and the raw table. event_ts is in epoch milliseconds.
EVENT = struct_of(
    event_id="string",
    user_key="long",
    product_key="long",
    event_type="string",
    quantity="integer",
    amount="double",
    event_ts="long",
)
EVENT_FIELDS = tuple(EVENT.names)

MESSAGE = struct_of(
    partition_no="long", log_offset="long", appended_at="timestamp", payload="binary"
)
MESSAGE_POSITION = ("partition_no", "log_offset")
ARRIVAL_ORDER = ("appended_at", *MESSAGE_POSITION)

OFFERED_EVENT = StructType([*struct_of(arrival_no="long", batch_id="long"), *EVENT])
OFFER_ORDER = ("batch_id", "arrival_no")

FACT_EVENT = struct_of(
    event_id="string",
    user_key="long",
    product_key="long",
    date_key="date",
    event_type="string",
    quantity="integer",
    amount="double",
    event_ts="timestamp",
)
PRODUCT = struct_of(
    product_key="long",
    product_id="string",
    product_name="string",
    category="string",
    price="decimal(21,1)",
)
DATE = struct_of(
    event_date="date",
    year="integer",
    month="integer",
    day="integer",
    day_of_week="integer",
    day_type="string",
)

USER = struct_of(
    user_key="long", user_id="string", user_name="string", segment="string"
)
USER_EXTRACT = struct_of(USER, extracted_at="timestamp")
USER_VERSION = struct_of(
    USER,
    scd_id="string",
    updated_at="timestamp",
    valid_from="timestamp",
    valid_to="timestamp",
)
