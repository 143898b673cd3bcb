"""License text detection using n-gram diagonal voting in Spark SQL.

Document word n-grams are joined to template n-grams on their hash. Each match votes for a diagonal: its document
position minus its template position. An exact copy of a template puts all its votes on one diagonal, and each inserted
or deleted word shifts the remaining votes to an adjacent one. Each peak diagonal is therefore merged with its
neighbours into a band, and the document words around that band are verified by edit distance.

The join runs in the scan stage, and no group spans more than one document. Votes alone confirm an exact match, so only
documents with enough votes for a fuzzy match are tokenized again, and only their text is ever shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    lpad,
    map_from_arrays,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    select_keyed_texts,
    materialize_and_release_shuffles,
    text_of,
)
from tillhouse.llm.license_texts import NOTICES, PHRASES
from tillhouse.operators.joins import prefilter_for_join
from tillhouse.schema import struct_of
from tillhouse.session import create_local_df

NGRAM_SIZE = 3
# Limit on the combined size of the templates, which are broadcast. Fits the full texts of several hundred licenses.
MAX_TEMPLATE_CHARS = 4 << 20

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPANS_TYPE = "array<struct<start:long,end:long,label:string,is_phrase:boolean,similarity:double>>"


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add `n_words` and `licenses`, a sorted array of the spans of `text` that match a labelled template.

    Each span has zero-based `start` and exclusive `end` word offsets, a `label`, `is_phrase` and a `similarity`.
    Matching ignores ASCII case and punctuation. Every exact occurrence of one of the `phrases` is reported.
    `notices` must reach `min_similarity`, where similarity is 1 - word edits / template length. A notice match is
    dropped if a more similar one covers more than half of it; ties are kept.
    """
    templates = [(*phrase, True) for phrase in phrases] + [
        (*notice, False) for notice in notices
    ]
    if sum(len(text) for _, text, _ in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_CHARS} characters need several scans"
        )
    templates_df = _encode_templates(docs.sparkSession, templates, min_similarity)
    bands = _merge_diagonals(
        _group_matches_by_diagonal(docs, templates_df).join(
            broadcast(templates_df.drop("words", "spelling")), "template"
        )
    )
    spans = _verify_bands(
        docs, materialize_and_release_shuffles(bands, "license-bands"), templates_df
    )
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("span")).alias("spans")
    )
    return join_doc_results(
        docs.withColumn(
            "n_words", regexp_count(text_of(), lit(_WORD_PATTERN)).cast("long")
        ),
        materialize_and_release_shuffles(
            spans_by_doc.withColumn("spans", _keep_best_matches(col("spans"))),
            "license-spans",
        ),
        lambda result: {
            "licenses": coalesce(result["spans"], array().cast(_SPANS_TYPE))
        },
    )


def _words() -> Column:
    return regexp_extract_all(
        translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )


def _encode_templates(
    spark: SparkSession, templates: list[tuple[str, str, bool]], min_similarity: float
) -> DataFrame:
    """Return each template's `words`, `length`, maximum `edits`, encoded `spelling` and n-gram `width`."""
    schema = struct_of(
        template="integer", label="string", text="string", is_phrase="boolean"
    )
    df = create_local_df(
        spark,
        [(template_id, *template) for template_id, template in enumerate(templates)],
        schema,
    )
    max_edits = floor(F.round(F.size("words") * (1 - min_similarity), 9))
    df = df.select("template", "label", "is_phrase", _words().alias("words")).where(
        F.size("words") > 0
    )
    df = df.withColumns(
        {
            "spelling": _encode_passage(col("words")),
            "length": F.size("words"),
            "edits": when(col("is_phrase"), 0).otherwise(max_edits).cast("int"),
        }
    )
    # At least one n-gram of this width stays intact wherever the edits occur.
    return df.withColumn(
        "width", expr(f"int(greatest(1, least({NGRAM_SIZE}, length DIV (edits + 1))))")
    )


def _encode_passage(passage: Column) -> Column:
    """Encode each word of `passage` as one character, using its first position in the template `words` (0 if absent)."""

    def encode_word(word: Column) -> Column:
        return decode(
            unhex(lpad(F.hex(0x10000 + array_position("words", word)), 8, "0")),
            "UTF-32",
        )

    return array_join(transform(passage, encode_word), "")


def _group_matches_by_diagonal(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect n-gram matches into `votes` per document, template and diagonal.

    Each vote holds the n-gram's position in the document (`at`) and in the template (`place`).
    """
    widths = sorted(
        {NGRAM_SIZE, *(row.width for row in templates.select("width").collect())}
    )

    def hash_ngrams(position_col: str) -> list[Column]:
        words = [
            get("words", col(position_col) + offset) for offset in range(NGRAM_SIZE)
        ]
        return [xxhash64(lit(width), *words[:width]) for width in widths]

    positions = templates.withColumn(
        "place", explode(sequence(lit(0), F.size("words") - col("width")))
    )
    template_ngrams = positions.select(
        map_from_arrays(lit(widths), array(*hash_ngrams("place")))[col("width")].alias(
            "hash"
        ),
        "template",
        "place",
        F.slice("words", col("place") + 1, col("width")).alias("gram"),
    )
    tokenized = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, _words().alias("words")
    )
    tokens = tokenized.select("*", posexplode_outer("words").alias("at", "word"))
    matches = tokens.withColumn("hash", explode_outer(array(*hash_ngrams("at")))).join(
        broadcast(template_ngrams), "hash"
    )
    matches = matches.where(
        F.slice("words", col("at") + 1, F.size("gram")) == col("gram")
    )
    by_diagonal = matches.groupBy(
        *DOC_KEY_COLUMNS, "template", (col("at") - col("place")).alias("diagonal")
    )
    return by_diagonal.agg(collect_set(struct("at", "place")).alias("votes"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge each peak diagonal and those within `edits` of it into a band, returning its `first` and `last` vote."""
    # The window frame is the same for all templates, so scale each diagonal by its template's edit budget.
    scaled_diagonal = col("diagonal") / (col("edits") + 0.5)
    band_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    score = array(F.size("votes"), -col("diagonal"))
    merged = diagonals.withColumns(
        {
            "is_peak": score == F.max(score).over(band_window),
            "band": collect_list("votes").over(band_window),
        }
    )
    ngram_count = expr("length - width + 1")
    votes = flatten("band")
    # Each edit affects at most `width` n-grams.
    peaks = merged.where(
        col("is_peak") & (F.size(votes) >= ngram_count - col("width") * col("edits"))
    )
    is_verbatim = F.size("votes") == ngram_count
    votes = when(is_verbatim, col("votes")).otherwise(votes)
    bounds = array_min(votes).alias("first"), array_max(votes).alias("last")
    return peaks.select(
        *DOC_KEY_COLUMNS, "template", *bounds, is_verbatim.alias("is_verbatim")
    )


def _verify_bands(docs: DataFrame, bands: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the `span` of each band whose edit distance from its template is at most `edits`."""
    exact_matches = bands.where("is_verbatim").join(broadcast(templates), "template")
    exact_matches = exact_matches.selectExpr(
        "*", "first.at AS start", "last.at + width AS end", "0 AS distance"
    )
    fuzzy_candidates = _compute_edit_distances(
        docs, bands.where("NOT is_verbatim"), templates
    )
    span = struct(
        col("start").cast("long").alias("start"),
        col("end").cast("long").alias("end"),
        "label",
        "is_phrase",
        (1 - col("distance") / col("length")).alias("similarity"),
    )
    candidates = exact_matches.union(fuzzy_candidates.select(exact_matches.columns))
    return candidates.where(col("distance") <= col("edits")).select(
        *DOC_KEY_COLUMNS, span.alias("span")
    )


def _compute_edit_distances(
    docs: DataFrame, bands: DataFrame, templates: DataFrame
) -> DataFrame:
    """Extend each band to the `start` and `end` that best align with its template, and add the edit `distance`."""
    bands_by_doc = bands.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct(*bands.drop(*DOC_KEY_COLUMNS).columns)).alias("bands")
    )
    texts = prefilter_for_join(
        select_keyed_texts(docs), bands, "version", bands.count()
    ).join(bands_by_doc, list(DOC_KEY_COLUMNS))
    df = texts.select(*DOC_KEY_COLUMNS, "bands", _words().alias("own")).select(
        *DOC_KEY_COLUMNS, "own", inline("bands")
    )
    df = df.join(broadcast(templates), "template")

    def encode_slice(start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        return _encode_passage(F.slice("own", start + 1, end - start))

    def find_best_extension(doc_col: str, template_col: str) -> Column:
        def score_prefix(size: Column) -> Column:
            return array(levenshtein(left(doc_col, size), template_col), size)

        sizes = sequence(
            greatest(length(template_col) - col("edits"), lit(0)), length(doc_col)
        )
        return array_min(transform(sizes, score_prefix))[1]

    band_start = col("first.at")
    band_end = col("last.at") + col("width")
    # Reverse the text before the band so that the same prefix search extends both ends.
    context_columns = {
        "head": reverse(left("spelling", col("first.place"))),
        "tail": substr("spelling", expr("last.place + width + 1")),
        "before": reverse(
            encode_slice(expr("first.at - first.place - edits"), band_start)
        ),
        "after": encode_slice(band_end, expr("last.at - last.place + length + edits")),
    }
    bounds = {
        "start": band_start - find_best_extension("before", "head"),
        "end": band_end + find_best_extension("after", "tail"),
    }
    df = df.withColumns(context_columns).withColumns(bounds)
    # The explode blocks predicate pushdown. A pushed-down filter on the distance would recompute everything above.
    distance = levenshtein(encode_slice(col("start"), col("end")), "spelling")
    return df.withColumn("distance", explode_outer(array(distance)))


def _keep_best_matches(spans: Column) -> Column:
    """Keep only the best-matching notices for each passage, since related licenses differ by just a word or two."""

    def supersedes(other: Column, span: Column) -> Column:
        overlap = least(other["end"], span["end"]) - greatest(
            other["start"], span["start"]
        )
        is_better = ~other["is_phrase"] & (other["similarity"] > span["similarity"])
        return is_better & (2 * overlap > span["end"] - span["start"])

    return F.filter(
        spans,
        lambda span: (span["similarity"] == 1)
        | ~exists(spans, lambda other: supersedes(other, span)),
    )
