"""Random walks on the product browsing graph and connected components of the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.analytics.baskets import Baskets
from tillhouse.analytics.sessions import (
    continues_session,
    build_user_sequences,
    count_view_transitions,
)
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import is_event_type, total
from tillhouse.operators.components import connected_components
from tillhouse.operators.fixed_point import solve_linear
from tillhouse.operators.overlap import similar_item_links
from tillhouse.schema import EVENT_TYPES, PURCHASE
from tillhouse.session import materialize


def pagerank(raw_events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each viewed product's weighted PageRank `score` from view transitions within a session.

    The random walk teleports to a uniformly chosen product when it does not follow an edge, and always from a
    dangling node. Teleportation therefore adds the same constant to every product, so the system is solved with
    a constant of 1 and the scores are then normalized to sum to 1.
    """
    transitions = materialize(
        count_view_transitions(raw_events).toDF("node", "source", "count"), "moves"
    )
    edges = transitions.where(col("source").isNotNull())
    out_degrees = materialize(
        edges.groupBy("source").agg(F.sum("count").alias("leaving")), "departures"
    )
    raw_scores = solve_linear(
        transitions.select("node").distinct().withColumn("base", lit(1.0)),
        edges.join(out_degrees, "source").withColumn(
            "weight", damping * col("count") / col("leaving")
        ),
    )
    score = col("value") / raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.select(col("node").alias("product_key"), score.alias("score"))


def compute_purchase_probability(raw_events: DataFrame) -> DataFrame:
    """Compute the `probability` that a random walk from each product ends in a purchase (an absorbing Markov chain).

    Every view or cart is one transition, counted in `moves`: to the next event's product, to a purchase, or to an
    exit when the session ends. Self-loops only delay absorption and are excluded from the linear system.
    """
    node = col("node")
    page = col("page")
    count = col("count")
    transitions = materialize(_count_page_transitions(raw_events), "moves")
    # Each page visit has exactly one outgoing transition; those without a next event are session exits.
    visits = transitions.select(page.alias("node"), count.alias("moves"))
    outcomes = transitions.withColumns(
        {"bought": when(page.isNull(), count), "stayed": when(page == node, count)}
    )
    products = materialize(
        visits.unionByName(outcomes, allowMissingColumns=True)
        .where(node.isNotNull())
        .groupBy(node)
        .agg(*(total(col(name)).alias(name) for name in ("moves", "bought", "stayed"))),
        "pages",
    )
    # A user's last event on a product is never a self-loop, so this divisor is always positive.
    out_degree = col("moves") - col("stayed")
    probabilities = solve_linear(
        products.withColumn("base", col("bought") / out_degree),
        transitions.where(page != node)
        .join(products, "node")
        .withColumns({"source": page, "weight": count / out_degree}),
    )
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return products.join(probabilities, "node").select(
        node.alias("product_key"), "moves", probability.alias("probability")
    )


def _count_page_transitions(raw_events: DataFrame) -> DataFrame:
    """Count events by `page` and `node`, the page of the previous event in the same session.

    `page` is the product key for views and carts, and null for purchases.
    """
    events = filter_events_with_valid_time(raw_events, "user_key", "product_key").where(
        col("event_type").isin(*EVENT_TYPES)
    )
    page_events = events.withColumn(
        "page", when(~is_event_type(PURCHASE), col("product_key"))
    )
    previous_page = when(continues_session(), col("before.page"))
    return (
        build_user_sequences(page_events, "page")
        .rows.groupBy(previous_page.alias("node"), "page")
        .count()
    )


def find_copurchase_components(
    raw_events: DataFrame, min_jaccard_percent: int = 2
) -> DataFrame:
    """Assign each purchased product to its connected component, identified by the component's smallest product key.

    Two products are linked if they share at least two baskets and their Jaccard similarity is at least
    `min_jaccard_percent`.
    """
    baskets = Baskets(raw_events)
    edges = similar_item_links(
        baskets.items, "basket", "product_key", min_jaccard_percent
    )
    components = connected_components(edges).toDF("product_key", "group_key")
    component_sizes = materialize(
        components.groupBy("group_key").agg((F.count("*") + 1).alias("group_size")),
        "group-sizes",
    )
    return (
        baskets.products.join(components, "product_key", "left")
        .withColumn("group_key", coalesce("group_key", "product_key"))
        .join(component_sizes, "group_key", "left")
        .select(
            "product_key",
            "group_key",
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
