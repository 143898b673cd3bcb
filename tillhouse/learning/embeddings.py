"""Product embeddings in which products viewed in similar browsing contexts have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tillhouse.analytics.journeys import USER_PRODUCT_KEYS
from tillhouse.analytics.sessions import count_view_transitions
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.neighbours import dot, nearest_neighbours
from tillhouse.operators.ranking import add_row_number
from tillhouse.schema import VIEW
from tillhouse.session import materialize, get_shuffle_partitions


def embed_products(
    raw_events: DataFrame, dimensions: int = 16, num_neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Return each viewed product's `views`, unit `vector` and `similar_products` with their cosine `similarities`.

    Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) factorises the co-occurrence matrix of products viewed
    consecutively in a session, so training uses one row per pair regardless of session length and the vectors
    stay distributed. Products with no co-occurrences are imputed from the other products their viewers viewed,
    and have a null vector if there are none. The nearest-neighbour search covers both learned and imputed vectors.
    """
    view_counts = materialize(count_view_transitions(raw_events), "moves")
    transitions = view_counts.where(col("came_from").isNotNull()).select(
        "product_key", "came_from", "count"
    )
    symmetric_pairs = transitions.union(
        transitions.select("came_from", "product_key", "count")
    ).toDF("product_key", "neighbour", "count")
    cooccurrences = materialize(
        symmetric_pairs.groupBy("product_key", "neighbour").agg(*sum_columns("count")),
        "neighbours",
    )
    learned_vectors = materialize(
        _factorise(cooccurrences, dimensions, seed), "learned-vectors"
    )
    vectors = learned_vectors.union(
        materialize(
            _impute_vectors_from_viewers(raw_events, learned_vectors, dimensions),
            "placed-vectors",
        )
    )
    similar_products = (
        nearest_neighbours(
            vectors, "product_key", dimensions, num_neighbours, seed=seed
        )
        .groupBy("product_key")
        .agg(
            sort_array(collect_list(struct("place", "neighbour", "similarity"))).alias(
                "closest"
            )
        )
        .selectExpr(
            "product_key",
            "closest.neighbour AS similar_products",
            "closest.similarity AS similarities",
        )
    )
    return (
        view_counts.groupBy("product_key")
        .agg(F.sum("count").alias("views"))
        .join(vectors, "product_key", "left")
        .join(similar_products, "product_key", "left")
    )


def _impute_vectors_from_viewers(
    raw_events: DataFrame, learned_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Impute each missing product vector as the normalised mean of its viewers' mean product vectors."""
    viewed = (
        filter_events_with_valid_time(raw_events, *USER_PRODUCT_KEYS, event_type=VIEW)
        .select(*USER_PRODUCT_KEYS)
        .distinct()
    )
    viewed = materialize(viewed, "viewed-products")
    mean_vector = array(
        *(avg(col("vector")[axis]) for axis in range(dimensions))
    ).alias("vector")
    user_vectors = materialize(
        viewed.join(learned_vectors, "product_key")
        .groupBy("user_key")
        .agg(mean_vector),
        "tastes",
    )
    unmatched_views = viewed.join(learned_vectors, "product_key", "left_anti")
    return _normalise_vectors(
        unmatched_views.join(user_vectors, "user_key")
        .groupBy("product_key")
        .agg(mean_vector),
        dimensions,
    )


def _normalise_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    vectors_with_norm = vectors.withColumn(
        "length", sqrt(dot(col("vector"), col("vector"), dimensions))
    )
    unit_vector = transform("vector", lambda x: x / col("length"))
    return vectors_with_norm.where(col("length") > 0).select(
        "product_key", unit_vector.alias("vector")
    )


def _factorise(cooccurrences: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Factorise a symmetric co-occurrence matrix into a unit `vector` per `product_key`."""
    products = cooccurrences.select("product_key").distinct()
    if cooccurrences.isEmpty():
        return products.withColumn("vector", lit(None).cast("array<double>"))

    # ALS requires 32-bit ids, so map the 64-bit keys to row numbers.
    ids = materialize(
        add_row_number(products, ["product_key"], "id"), "product-numbers"
    )
    ratings = (
        cooccurrences.join(ids.toDF("product_key", "user"), "product_key")
        .join(ids.toDF("neighbour", "item"), "neighbour")
        .withColumn("rating", col("count").cast("float"))
    )
    num_blocks = min(
        get_shuffle_partitions(cooccurrences.sparkSession),
        cooccurrences.sparkSession.sparkContext.defaultParallelism,
    )
    als = ALS(
        rank=dimensions,
        implicitPrefs=True,
        maxIter=8,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    )
    return _normalise_vectors(
        ids.join(als.fit(ratings).itemFactors.toDF("id", "vector"), "id"), dimensions
    )
