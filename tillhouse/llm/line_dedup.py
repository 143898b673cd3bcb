"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008): each line is a set of words sorted by ascending frequency, and
two lines are compared only if their prefixes overlap and they pass the length and positional filters.

Prefixes are joined on pairs of adjacent words. The number of lines sharing one rare word grows linearly with the
corpus, so their comparisons grow quadratically, whereas lines share two words by chance far less often. Recall is
unaffected: if two sets differ in d words, one of their first d + 1 common words has the same successor in both.

A line needs only one earlier match, so similar pairs are never enumerated. One semi-join on the prefixes finds and
clusters the lines that have a candidate, and a second one, on the full word sets, stops at each line's first match.

Tables with one row per line use shuffle joins. Each may be small enough to broadcast, but broadcasts are retained
until garbage collection, so they would accumulate across steps.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.measures import total
from tillhouse.llm.documents import (
    WHITESPACE_PATTERN,
    DOC_KEY_COLUMNS,
    join_doc_results,
    select_keyed_texts,
    materialize_and_release_shuffles,
    text_of,
    get_unused_column_name,
)
from tillhouse.operators.joins import broadcast_if_small, fits_broadcast

# Bits of each word hash used for candidate generation. Matches are verified on all 64.
WORD_BITS = 40
# Bits in a word pair hash. Collisions only produce extra candidates.
PAIR_BITS = 48
# Hash buckets for word counts, which bounds the frequency table. Any word ordering gives the same result.
FREQUENCY_BUCKETS = 1 << 18
# Maximum number of lines in a cluster that one task compares a line with. Does not affect results.
TILE_LINES = 256
# A word pair shared by about this many tiles of lines is a hot key, detected by sampling this many lines per tile.
HOT_TILES = SAMPLES_PER_TILE = 4

# Makes Parquet bit-pack integers.
_BIT_PACKING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Lets AQE replace a sort-merge join with a shuffled hash join when every partition is below this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# Sizes the fast hash map of Spark's two-level aggregation to hold all buckets.
_BUCKET_COUNTING_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        (FREQUENCY_BUCKETS - 1).bit_length()
    )
}


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, tile_lines: int = TILE_LINES
) -> DataFrame:
    """Remove from `text` each line whose word set has a Jaccard similarity of `threshold` or more with an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, text hash and line number. They are compared against the
    input, so the earlier line may itself be removed. Words are not normalised. Lines without words are kept, and null
    text becomes empty. Adds `n_lines` (the original count) and `removed_lines` (sorted, zero-based line numbers).
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    lines = materialize_and_release_shuffles(
        _build_word_sets(docs), "word-sets", _BIT_PACKING_OPTIONS
    )
    exact_duplicates, distinct_lines = _split_exact_duplicates(lines)
    clusters = materialize_and_release_shuffles(
        _build_candidate_clusters(distinct_lines, min_similarity, tile_lines),
        "clusters",
        _HASH_JOIN_CONF,
    )
    members = _load_cluster_members(docs, lines, clusters)
    duplicates = exact_duplicates.union(
        _find_near_duplicate_lines(members, clusters, min_similarity, tile_lines)
    )
    duplicates_by_doc = (
        duplicates.select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )
    removals = materialize_and_release_shuffles(duplicates_by_doc, "removed-lines")
    empty_array = array().cast("array<int>")
    if fits_broadcast(
        docs.sparkSession,
        *removals.agg(count("*"), total(4 * F.size("numbers"))).first(),
    ):
        removals = broadcast(removals)
    return _remove_lines(
        join_doc_results(
            docs,
            removals,
            lambda result: {"removed_lines": coalesce(result["numbers"], empty_array)},
        )
    )


def _hash_distinct_words(line: Column) -> Column:
    """Return the distinct 64-bit hashes of a line's words."""
    # Splitting on one character is twice as fast as on a character class, and most lines have no other whitespace.
    has_other_whitespace = reduce(or_, (line.contains(char) for char in "\t\v\f\r"))
    normalised = when(
        has_other_whitespace, regexp_replace(line, WHITESPACE_PATTERN, " ")
    ).otherwise(line)
    hashes = transform(split(normalised, " "), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _build_word_sets(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's `line_id`, corpus position (`place`), distinct `words`, set `size` and digest."""

    def truncate_hash(word_hash: Column) -> Column:
        return shiftrightunsigned(word_hash, 64 - WORD_BITS)

    lines = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    word_sets = lines.select(
        # The nondeterministic id also blocks pushdown of the filter below, which would compute every set twice.
        monotonically_increasing_id().alias("line_id"),
        struct(*DOC_KEY_COLUMNS, "number").alias("place"),
        _hash_distinct_words(col("line")).alias("words"),
        xxhash64("line").alias("hash"),
        crc32("line").alias("check"),
    )
    word_sets = word_sets.withColumn("size", F.size("words").cast("long")).where(
        "size > 0"
    )
    # Spark skips codegen for `transform`, including its input, so the sets are built in an earlier step.
    return word_sets.withColumn("words", transform("words", truncate_hash))


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `place` of each exact duplicate of an earlier line, and the deduplicated `lines`."""
    digest_columns = ["hash", "check"]
    duplicate_digests = materialize_and_release_shuffles(
        lines.groupBy(digest_columns).count().where("count > 1").drop("count"),
        "repeated-lines",
    )
    occurrences = lines.select(*digest_columns, "line_id", "place").join(
        duplicate_digests, digest_columns, "left_semi"
    )
    occurrences = materialize_and_release_shuffles(
        occurrences, "copied-lines", _HASH_JOIN_CONF
    )
    first_occurrences = materialize_and_release_shuffles(
        occurrences.groupBy(digest_columns).agg(
            F.min(struct("place", "line_id")).alias("first")
        ),
        "first-copies",
    )
    duplicates = occurrences.join(first_occurrences, digest_columns).where(
        "line_id != first.line_id"
    )
    # A duplicate document row can repeat the first occurrence at the same `place`, which does not count as later.
    duplicates = materialize_and_release_shuffles(
        duplicates.selectExpr("line_id", "place", "place > first.place AS is_later"),
        "surplus-lines",
    )
    return duplicates.where("is_later").select("place"), _exclude_lines(
        lines, duplicates
    )


def _exclude_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the `lines` whose `line_id` is not in `excluded`.

    Ids come in consecutive ranges, so one bitmap covers up to 64 of them.
    """
    block = shiftright("line_id", 6)
    mask = _bit_mask(col("line_id"))
    bitmaps = materialize_and_release_shuffles(
        excluded.groupBy(block.alias("block")).agg(bit_or(mask).alias("marks")),
        "marked-lines",
    )
    can_broadcast = fits_broadcast(lines.sparkSession, bitmaps.count())
    joined = lines.withColumn("block", block).join(
        broadcast(bitmaps) if can_broadcast else bitmaps, "block", "left"
    )
    remaining = joined.where(coalesce("marks", lit(0)).bitwiseAND(mask) == 0).select(
        "line_id", "words", "size"
    )
    return (
        remaining
        if can_broadcast
        else materialize_and_release_shuffles(
            remaining, "distinct-lines", _BIT_PACKING_OPTIONS
        )
    )


def _frequency_bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(FREQUENCY_BUCKETS - 1)


def _compute_word_frequencies(lines: DataFrame) -> DataFrame:
    """Return one row whose `grades` array holds each bucket's log-scaled word count, shifted left by `WORD_BITS`."""
    buckets = lines.select(explode("words").alias("word")).select(
        _frequency_bucket(col("word")).alias("cell")
    )
    # Add one to every count so that empty buckets also get an array slot.
    bucket_counts = (
        buckets.union(lines.sparkSession.range(FREQUENCY_BUCKETS))
        .groupBy("cell")
        .count()
    )
    bucket_frequency = struct(
        "cell", shiftleft(floor(4 * log2("count")), WORD_BITS).alias("grade")
    )
    return materialize_and_release_shuffles(
        bucket_counts.agg(
            sort_array(collect_list(bucket_frequency))["grade"].alias("grades")
        ),
        "rarities",
        _BUCKET_COUNTING_CONF,
    )


def _sort_words_by_frequency(lines: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return `lines` with their `words` as sorted, frequency-prefixed hashes, rarest first."""

    def to_sort_key(word_hash: Column) -> Column:
        # Spark sorts longs much faster when they are non-nullable.
        return coalesce(
            col("grades")[_frequency_bucket(word_hash)].bitwiseOR(word_hash), lit(0)
        )

    # Use a scalar subquery: a literal array would be inlined in each of the many plan strings Spark builds and retains.
    with_frequencies = lines.withColumn("grades", frequencies.scalar())
    return with_frequencies.select(
        "line_id", "size", sort_array(transform("words", to_sort_key)).alias("words")
    )


def _prefix_pairs(
    lines: DataFrame, frequencies: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the hash (`pair`) and `position` of each adjacent word pair in each line's prefix."""
    size = col("size")
    distance_numerator = min_similarity.denominator - min_similarity.numerator
    # A match lacks at most `max_missing` of the line's words, and the two then differ in at most `max_differing`.
    max_missing = floor(size * distance_numerator / min_similarity.denominator)
    max_differing = floor(
        (size - max_missing) * distance_numerator / min_similarity.numerator
    )
    # Very small sets may share too few words to form a pair, so the end of the set acts as a sentinel word.
    last_position = when(size <= int(1 / (2 * min_similarity - 1)), size - 1).otherwise(
        size - 2
    )
    positions = explode(
        sequence(lit(0), least(max_missing + max_differing, last_position).cast("int"))
    )
    pair_hash = xxhash64(get("words", "position"), get("words", col("position") + 1))
    pairs = _sort_words_by_frequency(lines, frequencies).withColumn(
        "position", positions
    )
    return pairs.select(
        shiftleft(pair_hash, 64 - PAIR_BITS).alias("pair"),
        "position",
        "line_id",
        "size",
    )


def _build_candidate_clusters(
    lines: DataFrame, min_similarity: Fraction, tile_lines: int
) -> DataFrame:
    """Return (`cluster`, `line_id`) rows such that any two similar lines share at least one cluster.

    Candidates that share a word pair form a cluster identified by their smallest line id, so near-duplicates share
    many pairs but few clusters. Hot pairs are detected by sampling, and all their lines count as candidates. To avoid
    skew, each of those lines gets its cluster up front and a salted join key that matches only itself.
    """
    frequencies = _compute_word_frequencies(lines)
    sampled_pairs = _prefix_pairs(
        lines.sample(min(1.0, SAMPLES_PER_TILE / tile_lines), seed=0),
        frequencies,
        min_similarity,
    )
    pair_counts = sampled_pairs.groupBy("pair").agg(
        count("*").alias("lines"), F.min("line_id").alias("cluster")
    )
    hot_pairs = materialize_and_release_shuffles(
        pair_counts.where(col("lines") >= HOT_TILES * SAMPLES_PER_TILE).drop("lines"),
        "hot-pairs",
    )

    pairs = _prefix_pairs(lines, frequencies, min_similarity).join(
        broadcast_if_small(hot_pairs, hot_pairs.count()), "pair", "left"
    )
    join_key = when(col("cluster").isNull(), col("pair")).otherwise(
        xxhash64("pair", "line_id")
    )
    pairs = pairs.withColumn("pair", join_key)
    is_candidate = col("other.cluster").isNotNull() | (
        ~_equal_on("line_id")
        & _meets_similarity_threshold(_overlap_upper_bound(), min_similarity)
    )
    cluster_id = coalesce("cluster", F.min("line_id").over(Window.partitionBy("pair")))
    return (
        _semi_join_on(pairs, pairs, _equal_on("pair") & is_candidate)
        .select(cluster_id.alias("cluster"), "line_id")
        .distinct()
    )


def _overlap_upper_bound() -> Column:
    """Return the maximum overlap of two lines if this is their first common pair (length and positional filters).

    Before that pair, every common word is followed by a differing word in at least one of the lines.
    """
    left_position = col("one.position")
    right_position = col("other.position")
    max_prefix_overlap = least(
        left_position, right_position, floor((left_position + right_position) / 3)
    )
    return max_prefix_overlap + least(
        col("one.size") - left_position, col("other.size") - right_position
    )


def _load_cluster_members(
    docs: DataFrame, lines: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Enrich `clusters` with each line's `place`, `size` and full word hashes (`words`), recomputed from its text.

    Truncated hashes collide among millions of words, and candidate generation groups exactly those lines together.
    """
    clusters_by_line = clusters.groupBy("line_id").agg(
        collect_list("cluster").alias("clusters")
    )
    candidates = materialize_and_release_shuffles(
        lines.select("line_id", "place.*", "size").join(clusters_by_line, "line_id"),
        "wanted-lines",
        _HASH_JOIN_CONF,
    )
    line_key = [*DOC_KEY_COLUMNS, "number"]
    # Deduplicating repeated document rows and joining use the same key, so they share one shuffle.
    members = (
        _read_candidate_lines(docs, candidates)
        .dropDuplicates(line_key)
        .join(candidates.hint("merge"), line_key)
    )
    members = members.withColumns(
        {"place": struct(*line_key), "words": _hash_distinct_words(col("line"))}
    )
    members = materialize_and_release_shuffles(
        members.select("clusters", "line_id", "place", "size", "words"),
        "cluster-lines",
        _BIT_PACKING_OPTIONS,
    )
    return members.select(
        explode("clusters").alias("cluster"), "line_id", "place", "size", "words"
    )


def _read_candidate_lines(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `number` and `line` for all `candidates` and lines a multiple of 64 away from one.

    Each document has one 64-bit bitmap. If the bitmaps can be broadcast, other lines are dropped in the scan stage.
    """
    doc_hash = xxhash64(*DOC_KEY_COLUMNS)
    mask = _bit_mask(col("number"))
    bitmaps = materialize_and_release_shuffles(
        candidates.groupBy(doc_hash.alias("document")).agg(bit_or(mask).alias("marks")),
        "marked-documents",
    )
    texts = select_keyed_texts(docs).withColumn("document", doc_hash)
    texts = texts.join(broadcast_if_small(bitmaps, bitmaps.count()), "document")
    lines = texts.select(
        *DOC_KEY_COLUMNS,
        "marks",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    return lines.where(col("marks").bitwiseAND(mask) != 0).drop("marks")


def _find_near_duplicate_lines(
    members: DataFrame, clusters: DataFrame, min_similarity: Fraction, tile_lines: int
) -> DataFrame:
    """Return the `place` of each line that is similar to an earlier line in one of its clusters.

    Lines in a large cluster are first compared with its earliest line, which resolves most near-duplicates. The rest
    are then compared with each tile of the cluster in separate tasks.
    """
    passes_length_filter = _meets_similarity_threshold(
        least("one.size", "other.size"), min_similarity
    )
    is_match = when(
        (col("other.place") < col("one.place")) & passes_length_filter,
        _meets_similarity_threshold(
            F.size(array_intersect("one.words", "other.words")), min_similarity
        ),
    )
    tile_counts = clusters.groupBy("cluster").agg(
        ceil(count("*") / tile_lines).alias("tiles")
    )
    large_clusters = materialize_and_release_shuffles(
        tile_counts.where("tiles > 1"), "crowded-clusters"
    )
    large_clusters = broadcast_if_small(large_clusters, large_clusters.count())

    small_cluster_lines = members.join(large_clusters, "cluster", "left_anti")
    # With the same columns in the same order on both sides of a self-join, Spark computes and shuffles them once.
    small_cluster_matches = _semi_join_on(
        small_cluster_lines, small_cluster_lines, _equal_on("cluster") & is_match
    )

    large_cluster_lines = materialize_and_release_shuffles(
        members.join(large_clusters, "cluster").withColumn(
            "parities", _parity_bitmap(col("words"))
        ),
        "crowded-lines",
    )
    earliest_lines = (
        large_cluster_lines.groupBy("cluster")
        .agg(min_by(struct("*"), "place").alias("line"))
        .select("line.*")
    )
    first_pass_matches = _semi_join_on(
        large_cluster_lines,
        materialize_and_release_shuffles(earliest_lines, "earliest-lines"),
        _equal_on("cluster") & is_match,
    )
    first_pass_matches = materialize_and_release_shuffles(
        first_pass_matches.select("line_id", "place"), "settled-lines"
    )

    probes = large_cluster_lines.join(first_pass_matches, "line_id", "left_anti")
    probes = probes.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    tiled_lines = large_cluster_lines.withColumn(
        "tile", pmod(xxhash64("line_id"), col("tiles"))
    )
    hamming_distance = bit_count(col("one.parities").bitwiseXOR(col("other.parities")))
    passes_bitmap_filter = _meets_similarity_threshold(
        floor((col("one.size") + col("other.size") - hamming_distance) / 2),
        min_similarity,
    )
    tile_matches = _semi_join_on(
        probes,
        tiled_lines,
        _equal_on("cluster") & _equal_on("tile") & when(passes_bitmap_filter, is_match),
    )
    return reduce(
        DataFrame.union,
        (
            matches.select("place")
            for matches in (small_cluster_matches, first_pass_matches, tile_matches)
        ),
    )


def _parity_bitmap(words: Column) -> Column:
    """Return a 64-bit bitmap in which each word toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of words in which their sets differ.
    """
    return aggregate(
        words, lit(0).cast("long"), lambda acc, word: acc.bitwiseXOR(_bit_mask(word))
    )


def _bit_mask(value: Column) -> Column:
    """Return a long with one bit set, at the index given by the lowest six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _meets_similarity_threshold(overlap: Column, min_similarity: Fraction) -> Column:
    """Check whether two sets with `overlap` common words reach `min_similarity`, using exact integer arithmetic."""
    total_size = col("one.size") + col("other.size")
    return (
        overlap.cast("long") * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )


def _semi_join_on(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Semi-join `left` (aliased ``one``) with `right` (aliased ``other``) on `condition`."""
    return left.alias("one").join(right.alias("other"), condition, "left_semi")


def _equal_on(column: str) -> Column:
    return col(f"one.{column}") == col(f"other.{column}")


def _remove_lines(docs: DataFrame) -> DataFrame:
    """Drop the `removed_lines` from each `text`, in time linear in its length."""
    temp_col = get_unused_column_name(docs, "_lines")
    lines = col(temp_col)
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), col("removed_lines")
    )
    filtered_text = when(
        F.size("removed_lines") > 0,
        array_join(transform(retained_indices, lambda index: lines[index]), "\n"),
    )
    columns = {
        "n_lines": F.size(lines).cast("long"),
        "text": filtered_text.otherwise(text_of()),
    }
    # The explode blocks predicate pushdown. A pushed-down filter on the result would re-split the text for every line.
    return (
        docs.withColumn(temp_col, explode_outer(array(split(text_of(), "\n"))))
        .withColumns(columns)
        .drop(temp_col)
    )
