"""Point-in-time filtering of crawl captures against blocklists and allowlists as of fetch time, in Spark SQL.

Each list is a changelog of timestamped entries with these columns:

- `list_name`: entries in different lists do not supersede each other.
- `pattern`: a domain, which includes its subdomains, optionally followed by leading path segments.
- `action`: `block` or `allow`; anything else, such as `remove`, removes the pattern from the list.
- `effective_at`, and `expires_at` if the entry expires automatically.

Each URL is expanded into its few candidate patterns, which makes matching an equi-join. An as-of join then matches
captures to each pattern's validity intervals without row explosion, slicing hot domains by time to handle skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    substring_index,
    unix_micros,
    xxhash64,
)

from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_doc_results,
    materialize_and_release_shuffles,
)
from tillhouse.llm.urls import extract_host, extract_path
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.sequences import Sequences

# Actions in ascending priority, used to break ties between entries.
ACTIONS = ("allow", "block")
# Minimum slice size when splitting a hot pattern's timeline.
SLICE_CAPTURES = 128

_LIST_ENTRY_KEY = ("list_name", "pattern")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the changelog to `list_name`, normalised `pattern`, `action`, `valid_from` and exclusive `valid_to`.

    An entry is valid until it expires or is superseded by the list's next entry for its pattern; `valid_to` is null
    if neither happens. At equal timestamps, `block` takes precedence over `allow`, then removals, with remaining ties
    broken by latest expiry. Entries without a host or `effective_at` are ignored.
    """
    pattern = array_join(
        array_prepend(_segments(col("pattern")), extract_host(col("pattern"))), "/"
    )
    priority = coalesce(array_position(lit(list(ACTIONS)), col("action")), lit(0))
    ranked_entry = struct(priority, col("expires_at").isNull(), "expires_at", "action")
    valid_entries = entries.where(
        extract_host(col("pattern")).isNotNull() & col("effective_at").isNotNull()
    )
    changes = valid_entries.groupBy(
        "list_name", pattern.alias("pattern"), col("effective_at").alias("valid_from")
    )
    changes = changes.agg(F.max(ranked_entry).alias("entry")).select(
        *_LIST_ENTRY_KEY,
        "valid_from",
        "entry.action",
        "entry.expires_at",
        (-_micros("valid_from")).alias("age")
    )
    changes_with_next = (
        Sequences.of(
            materialize_and_release_shuffles(changes, "list-changes"),
            _LIST_ENTRY_KEY,
            ["age"],
        )
        .with_previous("next", "valid_from")
        .rows
    )
    valid_to = least("expires_at", "next.valid_from").alias("valid_to")
    intervals = changes_with_next.where(col("action").isin(*ACTIONS)).select(
        *_LIST_ENTRY_KEY, "action", "valid_from", valid_to
    )
    return intervals.where(
        col("valid_to").isNull() | (col("valid_from") < col("valid_to"))
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each row's `url` against the `entries` that were active at its `fetched_at`.

    The active pattern with the longest domain, then the longest path, takes precedence. Ties go to `block`, then to
    the list name that sorts last. Adds `blocked` and the selected entry's `list_name`, `pattern`, `action` and
    `listed_since`, which are null if nothing matches. A URL without a host matches nothing. A capture without a
    timestamp is matched only against open-ended entries.
    """
    intervals = materialize_and_release_shuffles(
        validity_intervals(entries).withColumn("instant", _micros("valid_from")),
        "list-intervals",
    )
    n_labels, n_segments = _pattern_depth(col("pattern"))
    max_depths = intervals.agg(F.max(n_labels), F.max(n_segments)).first()

    # Key captures by fetch time and URL, so duplicates are evaluated once.
    capture_key = [
        coalesce(_micros("fetched_at"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64("url").alias("version"),
    ]
    url = col("url")
    urls = captures.select(
        *capture_key,
        split(extract_host(url), r"\.").alias("labels"),
        _segments(url).alias("segments")
    )
    candidates = _explode_candidate_patterns(
        urls.distinct(), *(depth or 0 for depth in max_depths)
    ).withColumn("instant", col("doc"))
    # Spark can split a skewed join key only if nothing downstream relies on the join's partitioning.
    matches = materialize_and_release_shuffles(
        candidates.join(
            materialize_and_release_shuffles(
                intervals.select(*_LIST_ENTRY_KEY).distinct(), "listings"
            ),
            "pattern",
        ),
        "listed-captures",
    )
    latest_matches = as_of_join(
        matches,
        intervals,
        _LIST_ENTRY_KEY,
        "instant",
        "entry",
        slice_rows=SLICE_CAPTURES,
    )
    is_expired = coalesce(_micros("entry.valid_to") <= col("instant"), lit(False))
    active_matches = latest_matches.where(col("entry").isNotNull() & ~is_expired)

    ranked_entry = struct(
        n_labels,
        n_segments,
        "entry.action",
        *_LIST_ENTRY_KEY,
        col("entry.valid_from").alias("listed_since")
    )
    output_columns = (*_LIST_ENTRY_KEY, "action", "listed_since")
    best_matches = active_matches.groupBy(*DOC_KEY_COLUMNS).agg(
        *(F.max(ranked_entry)[name].alias(name) for name in output_columns)
    )
    return join_doc_results(
        captures,
        materialize_and_release_shuffles(best_matches, "url-verdicts"),
        lambda results: {
            "blocked": results["action"].eqNullSafe("block"),
            **{name: results[name] for name in output_columns},
        },
        capture_key,
    )


def _explode_candidate_patterns(
    urls: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into all combinations of domain suffix and path prefix, up to the given depths."""
    domains = urls.withColumn(
        "depth", explode(sequence(lit(0), least(size("labels"), lit(max_labels))))
    )
    path_depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    paths = domains.where(col("labels").isNotNull() & (col("depth") > 0)).withColumn(
        "steps", explode(path_depths)
    )
    domain = array_join(F.slice("labels", -col("depth"), col("depth")), ".")
    return paths.select(
        *DOC_KEY_COLUMNS,
        concat_ws("/", domain, F.slice("segments", 1, col("steps"))).alias("pattern")
    )


def _segments(url: Column) -> Column:
    return array_remove(split(extract_path(url), "/"), "")


def _pattern_depth(pattern: Column) -> tuple[Column, Column]:
    """Count the domain labels and path segments in a normalised pattern."""
    return (
        size(split(substring_index(pattern, "/", 1), r"\.")),
        size(split(pattern, "/")) - 1,
    )


def _micros(column: str) -> Column:
    return unix_micros(col(column).cast("timestamp"))
