"""Product graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.graphs import products
from tillhouse.sources.inputs import RAW_EVENTS


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their PageRank centrality in the browsing graph."""
    return products.pagerank(RAW_EVENTS.read(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each product page ends in a purchase."""
    return products.compute_purchase_probability(RAW_EVENTS.read(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph."""
    return products.find_copurchase_components(RAW_EVENTS.read(spark, data_dir))
