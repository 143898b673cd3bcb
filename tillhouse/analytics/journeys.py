"""Purchase journey analytics: cart abandonment, attribution and conversion funnels.

Views, carts and purchases are matched in event-time order per user and product, avoiding pairwise joins.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tillhouse.functions import attributes
from tillhouse.functions.clock import DAY_MS, WEEK_MS, epoch_ms, utc_date, week_start
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import is_event_type
from tillhouse.operators.asof import as_of_join, running_as_of
from tillhouse.operators.sequences import (
    Sequences,
    running_max,
    running_min,
    running_sum,
)
from tillhouse.schema import CART, PURCHASE, VIEW

USER_PRODUCT_KEYS = ("user_key", "product_key")


def select_journey_events(
    raw_events: DataFrame, event_type: str, *extra_columns: str
) -> DataFrame:
    """Select the ID, user, product, timestamp and `extra_columns` of valid events of the given type."""
    events = filter_events_with_valid_time(
        raw_events, *USER_PRODUCT_KEYS, event_type=event_type
    )
    return events.select("event_id", *USER_PRODUCT_KEYS, "event_ts", *extra_columns)


def with_next_purchase(
    carts: DataFrame, purchases: DataFrame, within_ms: int
) -> DataFrame:
    """Add `purchase_id` and `lag_ms` for the first purchase 0 to `within_ms` (inclusive) after each cart event."""
    matched = as_of_join(
        carts, purchases, USER_PRODUCT_KEYS, "event_ts", "purchase", forward=True
    )
    lag_ms = col("purchase.event_ts") - col("event_ts")
    return matched.select(
        *carts.columns,
        when(lag_ms <= within_ms, col("purchase.event_id")).alias("purchase_id"),
        when(lag_ms <= within_ms, lag_ms).alias("lag_ms"),
    )


def abandoned_carts(
    raw_events: DataFrame, run_at: datetime, within_ms: int = DAY_MS
) -> DataFrame:
    """Return cart additions whose conversion window closed by `run_at` without a purchase, valued at list price."""
    eligible_carts = select_journey_events(raw_events, CART, "quantity").where(
        col("event_ts") <= epoch_ms(run_at) - within_ms
    )
    list_value = col("quantity") * attributes.list_price(col("product_key"))
    return (
        with_next_purchase(
            eligible_carts, select_journey_events(raw_events, PURCHASE), within_ms
        )
        .where(col("lag_ms").isNull())
        .select(
            "event_id",
            *USER_PRODUCT_KEYS,
            timestamp_millis("event_ts").alias("cart_ts"),
            "quantity",
            list_value.alias("list_value"),
        )
    )


def purchase_attribution(
    raw_events: DataFrame, lookback_ms: int = WEEK_MS
) -> DataFrame:
    """Return each purchase with the buyer's view count and last view of that product in the lookback window.

    The running view count is looked up twice per purchase: at purchase time and just before the window starts.
    """
    event_ts = col("event_ts")
    probes = select_journey_events(raw_events, PURCHASE).withColumn(
        "bought_ms", event_ts
    )
    probes = probes.withColumn(
        "event_ts", explode(array(event_ts, event_ts - lookback_ms - 1))
    )
    running_views = running_as_of(
        probes,
        select_journey_events(raw_events, VIEW),
        USER_PRODUCT_KEYS,
        "event_ts",
        views=running_sum(lit(1)),
        last_view=running_max(struct(event_ts, "event_id")),
    )
    view_count = coalesce("views", lit(0))
    purchase_ms = col("bought_ms")
    per_purchase = running_views.groupBy(
        "event_id", *USER_PRODUCT_KEYS, purchase_ms
    ).agg(
        (F.max(view_count) - F.min(view_count)).alias("prior_views"),
        F.max(
            when(
                col("last_view.event_ts") >= purchase_ms - lookback_ms, col("last_view")
            )
        ).alias("credited"),
    )
    return per_purchase.select(
        "event_id",
        *USER_PRODUCT_KEYS,
        timestamp_millis(purchase_ms).alias("purchase_ts"),
        "prior_views",
        col("credited.event_id").alias("view_id"),
        (purchase_ms - col("credited.event_ts")).alias("lag_ms"),
    )


def ordered_funnel(raw_events: DataFrame, within_ms: int = WEEK_MS) -> DataFrame:
    """Count user-product pairs at each step of the view -> cart -> purchase funnel, by first-view week and category."""
    event_ts = col("event_ts")
    events = filter_events_with_valid_time(raw_events, *USER_PRODUCT_KEYS).withColumns(
        {"later": ~is_event_type(VIEW), "tie": F.hash("event_id")}
    )
    funnel_events = (
        Sequences.of(events, USER_PRODUCT_KEYS, ["event_ts", "later", "tie"])
        .with_running(first_view=running_min(when(is_event_type(VIEW), event_ts)))
        .rows.where(event_ts - col("first_view") <= within_ms)
    )
    per_user_product = funnel_events.groupBy(*USER_PRODUCT_KEYS, "first_view").agg(
        F.min(when(is_event_type(CART), event_ts)).alias("first_cart"),
        F.max(when(is_event_type(PURCHASE), event_ts)).alias("last_purchase"),
    )
    return (
        per_user_product.groupBy(
            week_start(utc_date(col("first_view"))).alias("week_start"),
            attributes.category(col("product_key")).alias("category"),
        )
        .agg(
            count("*").alias("viewed"),
            count("first_cart").alias("carted"),
            count_if(col("last_purchase") >= col("first_cart")).alias("purchased"),
        )
        .withColumn("conversion", col("purchased") / col("viewed"))
    )
