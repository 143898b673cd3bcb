"""Market basket analysis. A basket is the set of products that one user purchased on one UTC date."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    size,
    struct,
)

from tillhouse.functions.clock import event_date
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.operators.overlap import count_shared_groups
from tillhouse.schema import PURCHASE
from tillhouse.session import materialize, get_shuffle_partitions


class Baskets:
    """Baskets built from raw events, materialized once to scratch storage for reuse across passes."""

    def __init__(self, raw_events: DataFrame):
        purchases = filter_events_with_valid_time(
            raw_events, "user_key", "product_key", event_type=PURCHASE
        )
        items = purchases.select(
            "user_key", event_date().alias("date"), "product_key"
        ).distinct()
        self.items = materialize(
            items.select(struct("user_key", "date").alias("basket"), "product_key"),
            "baskets",
        )
        self.products = materialize(
            self.items.groupBy("product_key").agg(F.count("*").alias("baskets")),
            "products",
        )

    def count(self) -> int:
        """Return the total number of baskets, regardless of size."""
        return self.items.select("basket.*").distinct().count()

    def pairs(self) -> DataFrame:
        """Return product pairs that co-occur in at least two baskets, with pair and per-product basket counts."""
        return (
            count_shared_groups(self.items, "basket", "product_key")
            .toDF("product_a", "product_b", "baskets")
            .join(self.products.toDF("product_a", "baskets_a"), "product_a")
            .join(self.products.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
        )


def find_product_pairs(raw_events: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift for the rule A -> B."""
    baskets = Baskets(raw_events)
    confidence = col("baskets") / col("baskets_a")
    lift = confidence * baskets.count() / col("baskets_b")
    return baskets.pairs().withColumns({"confidence": confidence, "lift": lift})


def find_frequent_itemsets(
    raw_events: DataFrame, min_baskets: int = 3, support_denominator: int = 2000
) -> DataFrame:
    """Return itemsets of any size found in at least `min_baskets` baskets, with support >= 1 / `support_denominator`.

    Infrequent products cannot be in a frequent itemset, so they are pruned before baskets are collected into arrays.
    At most `support_denominator` * mean basket size products remain, which bounds each array even for huge baskets.
    """
    baskets = Baskets(raw_events)
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    frequent_products = baskets.products.where(col("baskets") >= min_count)
    transactions = materialize(
        baskets.items.join(frequent_products, "product_key", "left_semi")
        .groupBy("basket")
        .agg(collect_list("product_key").alias("items"))
        .drop("basket"),
        "basket-lists",
    )
    # FP-growth uses ceil(minSupport * row count); subtracting 0.5 yields min_count despite floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(transactions.count(), 1))
    model = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(raw_events.sparkSession),
    ).fit(transactions)
    return model.freqItemsets.select(
        array_join(array_sort("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )
