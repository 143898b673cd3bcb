"""Extract main text by diffing each page against the pages with the nearest URLs on the same host.

Pages with neighbouring paths share a template, so the lines they have in common, in the same order, identify that
template regardless of markup. Markup is used only where diffing is insufficient: to drop adverts and comments that
vary between pages, and to preserve an article paragraph that one neighbour happens to quote.

Pages are paired using only line hashes, and large hosts are ranked in slices. All captures of a URL, and all adjacent
URLs with identical content, share one rank, so the search skips any number of duplicates in a single step.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.batches import with_batch_columns, make_batch_function
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    build_doc_key,
    materialize_and_release_shuffles,
    get_unused_column_name,
)
from tillhouse.llm.html_lines import FURNITURE, PROSE, parse_page
from tillhouse.llm.urls import extract_host, extract_path, extract_query
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import Sequences, running_sum

# Minimum number of pages per slice when splitting a large host.
SLICE_PAGES = 32
# Multiplier applied to the search radius while a page still has too few neighbours on one side.
SEARCH_GROWTH_FACTOR = 8

_ALIGNMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(DOC_KEY_COLUMNS, pa.int64()),
        "side": pa.int32(),
        "distance": pa.int32(),
        "shared": pa.list_(pa.int32()),
    }
)
_TEMPLATE_LINES_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int64(), "numbers": pa.list_(pa.int32())}
)


def extract_main_text(pages: DataFrame, neighbours_each_side: int = 3) -> DataFrame:
    """Add `text`, the newline-joined lines of each page's `html` with template and boilerplate lines removed.

    Each page is aligned with the nearest preceding and following pages on its host, in natural sort order of paths.
    Other captures of the same URL and pages containing all of its content are skipped in favour of more distant
    pages. Each URL is represented by its first non-empty capture by `page_id`, and adjacent duplicates count once.

    A line is a template line if it is in the longest common subsequence with at least half of the compared
    neighbours. A paragraph in a marked-up article is removed only if a full set of neighbours shares it, and is kept
    if most of the article would be removed too. `n_template_lines` counts lines removed solely by template detection.

    If the page has no article or main landmark, and a container holds the page's own headline and most of the other
    remaining text, everything outside that container is also removed. A page without a host or neighbours has no
    template lines, and null `html` produces empty text.
    """
    key = build_doc_key("page_id", "html", "url")
    url = col("url")
    keyed_pages = pages.select(
        *key,
        extract_host(url).alias("host"),
        _natural_sort_key(url).alias("path"),
        "html",
    )
    schema = "hashes array<long>, kinds array<tinyint>, content long"
    outlines = with_batch_columns(
        keyed_pages.dropna(subset="host"),
        schema,
        make_batch_function(_build_page_outline),
        text_column="html",
    )
    ranked = _rank_outlines(
        materialize_and_release_shuffles(
            outlines.drop("html").distinct(), "page-outlines"
        )
    )
    alignments = _find_neighbour_alignments(ranked, neighbours_each_side).join(
        ranked.select(*DOC_KEY_COLUMNS, "kinds"), list(DOC_KEY_COLUMNS)
    )
    template = alignments.mapInArrow(
        partial(_detect_template_batches, 2 * neighbours_each_side),
        from_arrow_schema(_TEMPLATE_LINES_SCHEMA),
    )

    numbers_col = get_unused_column_name(pages, "_numbers")
    annotated = join_doc_results(
        pages,
        materialize_and_release_shuffles(template, "template-lines"),
        lambda result: {numbers_col: result["numbers"]},
        key,
    )
    schema = "text string, n_template_lines long"
    return with_batch_columns(
        annotated,
        schema,
        make_batch_function(_extract_page_text),
        col(numbers_col),
        text_column="html",
    ).drop(numbers_col)


def _natural_sort_key(url: Column) -> Column:
    """Return the path and query with numbers zero-padded, so that /9 sorts next to /10."""
    padded = regexp_replace(
        concat(extract_path(url), extract_query(url)), r"\d+", "0" * 12 + "$0"
    )
    return regexp_replace(padded, r"0*(\d{12,})", "$1")


def _build_page_outline(page: bytes) -> tuple[list[int], list[int], int | None]:
    """Return the line hashes, the line kinds and a hash of the non-boilerplate content (None if there is none)."""

    def hash_text(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode()) >> 1

    lines = parse_page(page).lines
    content = "\n".join(text for text, kind in lines if kind != FURNITURE)
    return (
        [hash_text(text) for text, _ in lines],
        [kind for _, kind in lines],
        hash_text(content) if content else None,
    )


def _rank_outlines(outlines: DataFrame) -> DataFrame:
    """Rank outlines by path within each host, giving consecutive paths with identical content the same `rank`.

    `represents` flags one representative outline per rank.
    """
    first_capture = F.min(
        struct(isnull("content").alias("is_empty"), *DOC_KEY_COLUMNS, "content")
    ).alias("first")
    paths = materialize_and_release_shuffles(
        outlines.groupBy("host", "path")
        .agg(first_capture)
        .select("host", "path", "first.*"),
        "first-captures",
    )
    by_path = Sequences.of(paths, ["host"], ["path"], SLICE_PAGES).with_previous(
        "previous", "content"
    )
    by_path = by_path.with_column(
        "opens", expr("previous IS NULL OR NOT previous.content <=> content")
    )
    runs = by_path.with_running(rank=running_sum(col("opens").cast("long"))).rows
    runs = materialize_and_release_shuffles(
        runs.select(
            "host",
            "path",
            "rank",
            when(col("opens"), struct(*DOC_KEY_COLUMNS)).alias("first"),
        ),
        "ranks",
    )
    is_representative = (
        col("first").eqNullSafe(struct(*DOC_KEY_COLUMNS)).alias("represents")
    )
    ranked = outlines.join(runs, ["host", "path"])
    return materialize_and_release_shuffles(
        ranked.select(
            *DOC_KEY_COLUMNS,
            "host",
            "rank",
            "hashes",
            "kinds",
            "content",
            is_representative,
        ),
        "ranked-outlines",
    )


def _find_neighbour_alignments(
    ranked: DataFrame, neighbours_each_side: int
) -> DataFrame:
    """Collect into `witnesses` the line numbers each page shares with each of its nearest non-duplicate neighbours.

    The search expands on each side until it finds `neighbours_each_side` such pages or exhausts the host. Pages that
    share no lines are omitted.
    """
    representatives = ranked.where("represents").select(
        "host", "rank", col("hashes").alias("other")
    )
    sides = ranked.dropna(subset="content").withColumn("side", explode(lit([-1, 1])))
    side_key = [*DOC_KEY_COLUMNS, "side"]
    pending = sides
    results = []
    prev_radius = 0
    radius = neighbours_each_side
    while True:
        probes = pending.withColumn(
            "distance", explode(sequence(lit(prev_radius + 1), lit(radius)))
        )
        pairs = probes.withColumn("rank", expr("rank + side * distance")).join(
            representatives, ["host", "rank"]
        )
        pairs = pairs.select(*side_key, "distance", "hashes", "kinds", "other")
        results.append(
            materialize_and_release_shuffles(
                pairs.mapInArrow(_align_batches, from_arrow_schema(_ALIGNMENTS_SCHEMA)),
                "alignments",
            )
        )
        alignments = reduce(DataFrame.union, results)
        is_incomplete = (F.max("distance") == radius) & (
            F.count("shared") < neighbours_each_side
        )
        incomplete = materialize_and_release_shuffles(
            alignments.groupBy(side_key)
            .agg(is_incomplete.alias("is_short"))
            .where("is_short"),
            "short-sides",
        )
        if incomplete.isEmpty():
            break
        pending = sides.join(incomplete, side_key, "left_semi")
        prev_radius = radius
        radius = SEARCH_GROWTH_FACTOR * radius
    nearest = top_per_group(
        alignments.dropna(subset="shared"), side_key, ["distance"], neighbours_each_side
    )
    page_alignments = nearest.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list("shared").alias("witnesses")
    )
    return page_alignments.where(size(flatten("witnesses")) > 0)


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = zip(batch["hashes"], batch["kinds"], batch["other"])
        shared = [
            find_shared_lines(*(field.values.to_numpy().tolist() for field in row))
            for row in outlines
        ]
        yield pa.record_batch(
            [*(batch[name] for name in _ALIGNMENTS_SCHEMA.names[:-1]), shared],
            schema=_ALIGNMENTS_SCHEMA,
        )


def find_shared_lines(
    hashes: list[int], kinds: list[int], neighbour_hashes: list[int]
) -> list[int] | None:
    """Return the numbers of the non-boilerplate lines that align with `neighbour_hashes`, or None if they all do."""
    content_lines = {number for number, kind in enumerate(kinds) if kind != FURNITURE}
    shared = content_lines.intersection(
        longest_common_subsequence(hashes, neighbour_hashes)
    )
    return None if shared == content_lines else sorted(shared)


def _detect_template_batches(
    full_set: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for page in (row.as_py() for row in batch.to_struct_array()):
            if line_numbers := template_lines(
                page["kinds"], page["witnesses"], full_set
            ):
                records.append(
                    {
                        "doc": page["doc"],
                        "version": page["version"],
                        "numbers": line_numbers,
                    }
                )
        yield pa.RecordBatch.from_pylist(records, _TEMPLATE_LINES_SCHEMA)


def template_lines(
    kinds: list[int], alignments: list[list[int]], full_set: int
) -> list[int]:
    """Return a page's template line numbers, given the lines it shares with each neighbour."""
    votes = Counter(number for shared in alignments for number in shared)
    unmarked = [
        number
        for number, count in votes.items()
        if kinds[number] != PROSE and 2 * count >= len(alignments)
    ]
    prose = [
        number
        for number, count in votes.items()
        if kinds[number] == PROSE and count == full_set
    ]
    return sorted(unmarked + prose if 2 * len(prose) < kinds.count(PROSE) else unmarked)


def _extract_page_text(source: bytes, template: list[int] | None) -> tuple[str, int]:
    page = parse_page(source)
    dropped = set(template or ())
    lines = [
        text * (kind != FURNITURE and number not in dropped)
        for number, (text, kind) in enumerate(page.lines)
    ]
    offsets = [0, *accumulate(map(len, lines))]
    for headline, container in page.headed_boxes:
        container_length = offsets[container.stop] - offsets[container.start]
        if (
            lines[headline]
            and container_length - len(lines[headline])
            >= offsets[-1] - container_length
        ):
            lines = lines[container.start : container.stop]
            break
    return "\n".join(filter(None, lines)), len(dropped)
