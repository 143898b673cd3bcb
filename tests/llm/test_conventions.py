"""Test conventions shared by all operators: edge-case rows, passthrough columns, empty input and physical plans."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    utc,
)
from tillhouse.llm import documents
from tillhouse.llm.decontamination import find_benchmark_leaks
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language import identify_languages, train_language_models
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.pieces import decode_pieces, encode_pieces
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.queries import default_piece_model
from tillhouse.llm.simhash_dedup import group_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.url_filter import filter_urls

SCHEMA = "doc_id long, page_id long, text string, html string, lang string, source string, url string, fetched_at timestamp"
TEXT = "All rights reserved. " + " ".join(f"word{i}" for i in range(30))
FULL = (
    1,
    1,
    TEXT,
    f"<p>{TEXT}",
    "en",
    "a.example",
    "http://a.example/1",
    utc(2024, 1, 1),
)
ROWS = [
    FULL,
    FULL,
    (2, 2, *FULL[2:]),
    (None,) * 8,
    *(FULL[:i] + (None,) + FULL[i + 1 :] for i in range(8)),
]
INTERNAL_NAMES = [
    "doc",
    "version",
    "_doc",
    "_VERSION",
    "_found",
    "_annotated",
    "_numbers",
    "words",
    "line",
    "a.b `c`",
]
URL_RULE_COLUMNS = [
    "source AS list_name",
    "url AS pattern",
    "'block' AS action",
    "fetched_at AS effective_at",
]

OPERATORS = {
    "passages": remove_repeated_passages,
    "simhash": group_near_duplicates,
    "licenses": scan_licenses,
    "lines": remove_similar_lines,
    "languages": lambda df: identify_languages(df, train_language_models(df)),
    "quality": judge_quality,
    "html": extract_main_text,
    "pieces": lambda df: decode_pieces(
        encode_pieces(df, default_piece_model()), default_piece_model()
    ),
    "leaks": lambda df: find_benchmark_leaks(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "urls": lambda df: filter_urls(
        df, df.selectExpr(*URL_RULE_COLUMNS, "timestamp(NULL) AS expires_at")
    ),
}
JVM_ONLY_OPERATORS = {"licenses", "lines", "urls"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_nulls_duplicates_extra_columns_and_empty_input(
    spark, monkeypatch, name
):
    operator = OPERATORS[name]
    input_df = create_df(spark, ROWS, SCHEMA)
    plans = []
    original_materialize = documents.materialize

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(documents, "materialize", materialize_spy)
    baseline_df = operator(input_df)
    expected = collect_tuples(baseline_df)
    assert len(expected) == len(ROWS)
    forbidden_nodes = "CartesianProduct|NestedLoopJoin" + "|Python|Arrow|Pandas" * (
        name in JVM_ONLY_OPERATORS
    )
    assert not re.search(
        forbidden_nodes, "".join(plans) + get_physical_plan(baseline_df)
    )

    added_columns = [
        column for column in baseline_df.columns if column not in input_df.columns
    ]
    extra_columns = [*added_columns, *INTERNAL_NAMES]
    extra_columns_df = operator(
        input_df.select("*", *(lit("mine").alias(column) for column in extra_columns))
    )
    assert extra_columns_df.columns == input_df.columns + extra_columns
    assert_same_rows(
        extra_columns_df, [row + ("mine",) * len(INTERNAL_NAMES) for row in expected]
    )

    empty_df = operator(create_df(spark, [], SCHEMA))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []
