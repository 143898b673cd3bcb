"""Approximate nearest neighbours of unit vectors at a measured recall, using random-hyperplane LSH (Charikar, 2002).

Similar vectors fall on the same side of most hyperplanes, so they tend to be close when sorted by hash code. Each
ordering is split into equal-sized buckets, which avoids skew even if all vectors are identical.

The number of orderings needed depends on the count and distribution of the vectors. A blockwise brute-force search
therefore computes the ground truth for a sample, and orderings are added until the target recall is reached on it.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import Sequences, running_sum
from tillhouse.session import materialize, get_shuffle_partitions

# Approximate sample size for measuring recall, enough to estimate it to within about 0.01.
RECALL_SAMPLE = 1000

_CODE_BITS = 32
_ROUNDING = 1e-9

log = logging.getLogger(__name__)


def dot(left: Column, right: Column, dimensions: int) -> Column:
    return sum(
        (left[axis].cast("double") * right[axis] for axis in range(dimensions)),
        lit(0.0),
    )


def nearest_neighbours(
    vectors: DataFrame,
    key: str,
    dimensions: int,
    k: int,
    num_orderings: int = 8,
    bucket_size: int = 1024,
    seed: int = 0,
    target_recall: float = 0.95,
) -> DataFrame:
    """Find each `key`'s `k` nearest neighbours by `vector`, as rows of `place`, `neighbour` and cosine `similarity`.

    The search adds `num_orderings` orderings per round until it reaches `target_recall` on a sample. It falls back to
    exact search once that would cost as much as comparing all pairs, so a few thousand vectors are searched exactly
    from the start.
    """
    vectors = materialize(
        vectors.select(col(key).alias("key"), col("vector").cast("array<double>")),
        "vectors",
    )
    num_vectors = vectors.count()
    num_blocks = num_vectors // bucket_size + 1
    if num_blocks > num_orderings:
        sample_df = vectors.where(
            pmod(xxhash64("key"), lit(max(num_vectors // RECALL_SAMPLE, 1))) == 0
        )
        ground_truth = _exact_neighbours(
            sample_df, math.ceil(RECALL_SAMPLE / bucket_size), vectors, num_blocks, k
        )
        ground_truth = ground_truth.groupBy("key").agg(
            F.min("similarity").alias("least"), count("*").alias("wanted")
        )
        ground_truth = materialize(ground_truth, "true-neighbours")
        num_expected = ground_truth.agg(F.sum("wanted")).first()[0]
        rng, top_k = np.random.default_rng(seed), None
        for orderings_used in range(num_orderings, num_blocks, num_orderings):
            pairs = _search_buckets(
                vectors,
                rng.normal(size=(num_orderings, dimensions, _CODE_BITS)),
                bucket_size,
                k,
            )
            top_k = materialize(
                _top_k_neighbours(
                    top_k.drop("place").union(pairs) if top_k else pairs, k
                ),
                "neighbours",
            )
            hits = (
                top_k.join(ground_truth, "key")
                .where(col("similarity") >= col("least") - _ROUNDING)
                .count()
            )
            log.info(
                "%d orders find %d of the sample's %s true neighbours",
                orderings_used,
                hits,
                num_expected,
            )
            if num_expected and hits >= target_recall * num_expected:
                return top_k.withColumnRenamed("key", key)
    top_k = materialize(
        _exact_neighbours(vectors, num_blocks, vectors, num_blocks, k), "neighbours"
    )
    return top_k.withColumnRenamed("key", key)


def _exact_neighbours(
    queries: DataFrame,
    query_blocks: int,
    candidates: DataFrame,
    candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Find each query's exact `k` nearest neighbours by comparing every query block with every candidate block."""

    def assign_block(num_blocks: int) -> Column:
        return pmod(F.hash("key"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    queries = queries.select(
        "*",
        assign_block(query_blocks),
        explode_blocks(candidate_blocks),
        lit(True),
        lit(False),
    )
    candidates = candidates.select(
        "*",
        explode_blocks(query_blocks),
        assign_block(candidate_blocks),
        lit(False),
        lit(True),
    )
    members = queries.union(candidates).toDF(
        "key", "vector", "row", "column", "asks", "is_offered"
    )
    return _top_k_neighbours(_search_groups(members, ["row", "column"], k), k)


def _search_buckets(
    vectors: DataFrame, normals: np.ndarray, bucket_size: int, k: int
) -> DataFrame:
    """Find each vector's `k` nearest neighbours within its bucket in each ordering.

    `normals` contains one matrix of hyperplane normals per ordering.
    """

    @arrow_udf("array<long>")
    def encode(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(-1, normals.shape[1])
        bits = 1 << np.arange(normals.shape[2])
        codes = np.stack([(points @ planes > 0) @ bits for planes in normals], axis=1)
        return pa.array(codes.tolist(), pa.list_(pa.int64()))

    codes_df = materialize(
        vectors.select("*", posexplode(encode("vector")).alias("order", "code")),
        "vector-codes",
    )
    ranked_df = (
        Sequences.of(codes_df, ["order"], ["code", "key"])
        .with_running(rank=running_sum(lit(1)))
        .rows
    )
    # Offset the bucket boundaries in each ordering, so no vector always lands in an undersized bucket.
    bucket = floor(col("rank") / bucket_size + col("order") / len(normals))
    members = ranked_df.withColumns(
        {"bucket": bucket, "asks": lit(True), "is_offered": lit(True)}
    )
    return _search_groups(members.drop("code", "rank"), ["order", "bucket"], k)


def _search_groups(members: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Find the `k` nearest candidates (`is_offered`) for each query (`asks`) in its group. Smaller keys win ties."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        sides = [table.filter(table[role]) for role in ("asks", "is_offered")]
        keys, candidate_keys = (side["key"] for side in sides)
        if not len(keys) or not len(candidate_keys):
            return pa.table(
                {
                    "key": keys[:0],
                    "neighbour": candidate_keys[:0],
                    "similarity": pa.array([], pa.float64()),
                }
            )
        queries, candidates = (
            side["vector"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
            for side in sides
        )
        scores = queries @ candidates.T
        row_idx = np.arange(len(keys))
        matches = []
        scores[keys.to_numpy()[:, None] == candidate_keys.to_numpy()] = -np.inf
        for _ in range(k):
            best_idx = scores.argmax(axis=1)
            matches.append(
                np.stack((row_idx, best_idx))[:, scores[row_idx, best_idx] > -np.inf]
            )
            scores[row_idx, best_idx] = -np.inf
        query_idx, match_idx = np.concatenate(matches, axis=1)
        # Recompute the similarity: matrix product rounding varies by group, while this sum is the same in every group.
        similarity = (queries[query_idx] * candidates[match_idx]).sum(axis=1)
        return pa.table(
            {
                "key": keys.take(query_idx),
                "neighbour": candidate_keys.take(match_idx),
                "similarity": similarity,
            }
        )

    schema = members.select(
        "key", col("key").alias("neighbour"), lit(0.0).alias("similarity")
    ).schema
    # Groups are small but CPU-heavy, so set the partition count to stop Spark from coalescing them by size.
    partitioned_df = members.repartition(
        get_shuffle_partitions(members.sparkSession), *group_cols
    )
    return partitioned_df.groupBy(*group_cols).applyInArrow(search, schema.toNullable())


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs.repartition("key").distinct(),
        ["key"],
        [desc("similarity"), "neighbour"],
        k,
    )
