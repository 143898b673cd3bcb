"""Find pairs of items that co-occur in multiple groups, such as products in the same baskets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.measures import total
from tillhouse.session import materialize

# Larger groups are split into tiles of about this many items, and item pairs are generated per pair of tiles.
TILE_ITEMS = 256
PAIRS_PER_TASK = 20_000_000


def count_shared_groups(
    members: DataFrame,
    group_col: str,
    item_col: str,
    tile_items: int = TILE_ITEMS,
    among: Column | bool = True,
) -> DataFrame:
    """Return every pair `item_a` < `item_b` that shares at least two groups, with the exact count in `shared`.

    `members` must be unique on (group, item). It is read twice, so it should be materialized. Pairs that fail
    `among`, a predicate on `item_a` and `item_b`, are dropped before the shuffle.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two items that share two groups must share one
    that is neither item's largest, so candidate generation excludes each item's largest group, and a single
    huge group produces no pairs. Of a pair's two excluded groups, only the smaller can contain both items,
    which is verified with one lookup per candidate.
    """
    sized_df = _with_sized_groups(
        members.select(col(group_col).alias("key"), col(item_col).alias("item"))
    )
    largest_groups = materialize(
        sized_df.groupBy("item").agg(F.max("group").alias("largest")), "largest-groups"
    )
    prefixes = (
        sized_df.join(largest_groups, "item")
        .where(col("group") != col("largest"))
        .drop("largest")
    )

    candidates = (
        _pairs_by_tile(prefixes, tile_items)
        .where(lit(among))
        .groupBy("item_a", "item_b")
        .count()
        .join(largest_groups.toDF("item_a", "largest_a"), "item_a")
        .join(largest_groups.toDF("item_b", "largest_b"), "item_b")
    )
    lookup_keys = {
        "group": least("largest_a", "largest_b"),
        "item": when(col("largest_a") <= col("largest_b"), col("item_b")).otherwise(
            col("item_a")
        ),
    }
    lookup_df = sized_df.withColumn("holds_both", lit(1))
    verified_df = candidates.withColumns(lookup_keys).join(
        lookup_df, ["group", "item"], "left"
    )
    shared_count = col("count") + coalesce("holds_both", lit(0))
    return verified_df.select("item_a", "item_b", shared_count.alias("shared")).where(
        col("shared") > 1
    )


def similar_item_links(
    members: DataFrame, group_col: str, item_col: str, min_percent: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all similar item pairs.

    Two items are similar if they share at least two groups and their Jaccard similarity is at least `min_percent`.

    Items are equivalent if they have the same group count and the same non-singleton groups. Equivalent items match
    the same other items, so only one representative (`leader`) per equivalence class is paired. This keeps the pair
    count low when several huge groups contain the same items.
    """
    members = members.select(col(group_col).alias("key"), col(item_col).alias("item"))
    sized_df = _with_sized_groups(members)
    signature = struct(*(bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)))
    items = (
        sized_df.groupBy("item")
        .agg(count("*").alias("shared"), signature.alias("signature"))
        .where("shared > 1")
    )
    items = materialize(
        items.join(members.groupBy("item").agg(count("*").alias("groups")), "item"),
        "signatures",
    )
    class_keys = ["signature", "shared", "groups"]
    leaders = materialize(
        items.groupBy(class_keys).agg(F.min("item").alias("leader")), "twin-leaders"
    )

    def is_similar(shared_count: Column, count_a: Column, count_b: Column) -> Column:
        return shared_count * 100 >= (count_a + count_b - shared_count) * min_percent

    leader_groups = sized_df.join(leaders, col("item") == col("leader")).withColumn(
        "item", struct("groups", "leader")
    )
    min_count = col("item_a.groups")
    max_count = col("item_b.groups")
    leader_groups = materialize(leader_groups.select("group", "item"), "leader-groups")
    pairs = count_shared_groups(
        leader_groups,
        "group",
        "item",
        among=is_similar(min_count, min_count, max_count),
    )
    edges = pairs.where(is_similar(col("shared"), min_count, max_count)).select(
        "item_a.leader", "item_b.leader"
    )
    edges = materialize(edges.toDF("item", "leader"), "leader-links")

    # Equivalent items are connected if they are similar to each other or to any third item.
    self_similar_df = leaders.where(
        is_similar(col("shared"), col("groups"), col("groups"))
    ).select("leader")
    connected_df = (
        self_similar_df.union(edges.select("item"))
        .union(edges.select("leader"))
        .distinct()
    )
    equivalent_items = items.join(
        materialize(leaders.join(connected_df, "leader"), "linked-leaders"), class_keys
    )
    return edges.union(equivalent_items.select("item", "leader"))


def _with_sized_groups(members: DataFrame) -> DataFrame:
    """Return (`item`, `group`) rows for groups with at least two members. `group` is a struct that sorts by size."""
    sizes = materialize(
        members.groupBy("key").agg(count("*").alias("size")).where("size > 1"),
        "group-sizes",
    )
    return materialize(
        members.join(sizes, "key").select("item", struct("size", "key").alias("group")),
        "members",
    )


def _pairs_by_tile(members: DataFrame, tile_items: int) -> DataFrame:
    """Generate one row per group and item pair in `members`, using tiles to bound the size of collected lists."""
    # Spark sizes tasks by input bytes, which do not reflect the number of pairs generated here.
    max_pairs = members.agg(total(col("group.size") / 2)).first()[0]
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_pairs / PAIRS_PER_TASK),
    )

    def collect_items(tile_col: str) -> Column:
        return collect_list(when(col("tile") == col(tile_col), col("item")))

    num_tiles = ceil(col("group.size") / tile_items)
    tile_pairs = (
        members.withColumn("tile", pmod(xxhash64("item"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition(num_partitions, "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(collect_items("low").alias("ones"), collect_items("high").alias("others"))
    )
    left, right = col("one"), col("other")
    return (
        tile_pairs.withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .where((col("low") != col("high")) | (left < right))
        .select(
            least(left, right).alias("item_a"), greatest(left, right).alias("item_b")
        )
    )
