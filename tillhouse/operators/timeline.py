"""Point-in-time lookups on an SCD Type 2 history that may contain duplicates, overlaps or gaps.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). When versions overlap, the latest
`valid_from` takes precedence, with ties broken by the highest `scd_id`. Null keys never match a version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unix_micros,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.operators.asof import running_as_of
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.scd2 import PRECEDENCE
from tillhouse.operators.sequences import Sequences, running_max, running_sum
from tillhouse.session import materialize

# Above this many versions per key, scanning them for every row costs more than sorting the rows.
MAX_SEARCHED_VERSIONS = 64

_MIN_TIME = -(1 << 63)


def is_valid_at(valid_from: Column, valid_to: Column, timestamp: Column) -> Column:
    """Check whether `timestamp` falls within a version's validity interval."""
    return (valid_from <= timestamp) & (valid_to.isNull() | (valid_to > timestamp))


def with_versions(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    ts_col: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add the structs `version_then` (the version valid at `ts_col`) and `version_now` (the open version).

    Both contain `valid_from`, `scd_id`, `valid_to` and `columns`, and are null when no version matches.
    Rows are never dropped or duplicated. Uses a broadcast lookup if the history's measured size is small
    enough, and a sort-based as-of join otherwise.
    """
    versions_df = _versions(history_df, key, columns)
    stats_df = versions_df.groupBy(key).agg(
        F.count("*").alias("versions"),
        F.sum(octet_length(col("version").cast("string"))).alias("bytes"),
    )
    count, size, max_per_key = stats_df.agg(
        total(col("versions")), total(col("bytes")), F.max("versions")
    ).first()
    if (
        fits_broadcast(df.sparkSession, count, size)
        and (max_per_key or 0) <= MAX_SEARCHED_VERSIONS
    ):
        return _search_broadcast(df, versions_df, key, ts_col)
    return _merge_sorted(df, versions_df, key, ts_col)


def timeline(history_df: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per key and version start or end time (`since`), with the `version` valid from that time.

    `version` is the same struct as in `with_versions`, and is null when no version is valid.
    """
    return _build_timeline(_versions(history_df, key, columns), key)


def _versions(history_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    has_valid_interval = col("valid_to").isNull() | (
        col("valid_to") > col("valid_from")
    )
    return history_df.where(col(key).isNotNull() & has_valid_interval).select(
        key, struct(*PRECEDENCE, "valid_to", *columns).alias("version")
    )


def _search_broadcast(
    df: DataFrame, versions_df: DataFrame, key: str, ts_col: str
) -> DataFrame:
    lookup_df = versions_df.groupBy(key).agg(collect_list("version").alias("_versions"))
    version_cols = {
        "version_then": array_max(
            F.filter(
                "_versions",
                lambda v: is_valid_at(v.valid_from, v.valid_to, col(ts_col)),
            )
        ),
        "version_now": array_max(F.filter("_versions", lambda v: v.valid_to.isNull())),
    }
    return (
        df.join(broadcast(lookup_df), key, "left")
        .withColumns(version_cols)
        .select(*df.columns, *version_cols)
    )


def _merge_sorted(
    df: DataFrame, versions_df: DataFrame, key: str, ts_col: str
) -> DataFrame:
    version = col("version")
    timeline_df = _build_timeline(versions_df, key).select(
        key,
        unix_micros("since").alias("_micros"),
        struct("since", version).alias("step"),
    )
    # Give open versions the minimum timestamp so that they match every row with the same key.
    open_versions_df = versions_df.where(version.valid_to.isNull()).withColumn(
        "_micros", lit(_MIN_TIME)
    )
    matched_df = running_as_of(
        df.withColumn("_micros", coalesce(unix_micros(ts_col), lit(_MIN_TIME))),
        timeline_df.unionByName(open_versions_df, allowMissingColumns=True),
        [key],
        "_micros",
        _step=running_max(col("step")),
        version_now=running_max(version),
    )
    return matched_df.select(
        *df.columns, col("_step.version").alias("version_then"), "version_now"
    )


def _build_timeline(versions_df: DataFrame, key: str) -> DataFrame:
    version = col("version")
    endpoints = array(
        struct(version.valid_from.alias("since"), lit(1).alias("change")),
        struct(version.valid_to.alias("since"), lit(-1).alias("change")),
    )
    edges_df = (
        versions_df.distinct()
        .select(key, version, version.scd_id.alias("scd_id"), inline(endpoints))
        .where(col("since").isNotNull())
    )
    numbered = Sequences.of(
        edges_df, [key], ["since", "change", "scd_id"]
    ).with_running(
        edge=running_sum(lit(1)),
        latest_open=running_max(when(version.valid_to.isNull(), version)),
        yet_to_end=running_sum(when(version.valid_to.isNotNull(), col("change"))),
    )
    # A newly started version always takes precedence. When a version ends, an older one may apply again if it
    # is still open or ends later.
    candidate = when(col("change") > 0, version).otherwise(col("latest_open"))
    edges_df = materialize(
        numbered.rows.withColumn("contender", candidate).drop("latest_open", "scd_id"),
        "version-edges",
    )
    candidates_df = edges_df.selectExpr(
        key, "since", "edge", "contender AS version"
    ).unionByName(_find_overlapping_versions(edges_df, key))
    effective_version = F.max(struct("edge", version)).version
    return materialize(
        candidates_df.groupBy(key, "since").agg(effective_version.alias("version")),
        "timeline",
    )


def _find_overlapping_versions(edges_df: DataFrame, key: str) -> DataFrame:
    """For each end edge inside other closed versions, return a few of those versions, always including the latest.

    Comparing every end edge with every version would be quadratic in the versions per key. Instead, each key's
    numbered edges are grouped into aligned blocks of 1, 2, 4, ... edges (dyadic intervals). A version's span is
    covered by its first and last complete block of each size, and an edge belongs to one block of each size, so
    the lookup becomes an equi-join on O(log n) blocks.
    """
    edge = col("edge")
    spans_df = edges_df.groupBy(key, "version").agg(
        (F.min(edge) + 1).alias("start"), F.max(edge).alias("end")
    )
    latest_df = (
        _covering_blocks(spans_df)
        .groupBy(key, "width", "block")
        .agg(F.max("version").alias("version"))
    )
    ends_df = edges_df.where("change < 0 AND yet_to_end > 0")
    probe_df = ends_df.select(key, "since", edge, _widths_up_to(edge)).withColumn(
        "block", edge - edge % col("width")
    )
    return probe_df.join(
        materialize(latest_df, "version-blocks"), [key, "width", "block"]
    ).drop("width", "block")


def _covering_blocks(spans_df: DataFrame) -> DataFrame:
    """Return the first and last complete block of each `width` in [`start`, `end`). `block` is its first edge."""
    start = col("start")
    end = col("end")
    width = col("width")
    first_block = start + pmod(-start, width)
    last_block = end - end % width - width
    return (
        spans_df.where(end > start)
        .select("*", _widths_up_to(end - start))
        .where(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
    )


def _widths_up_to(limit: Column) -> Column:
    """Generate one `width` row per power of two up to and including `limit`, which must be positive."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return explode(
        transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("long"))
    ).alias("width")
