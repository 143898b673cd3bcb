import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

import corpus_pipeline
from tests.llm.corpus import sort_by_id, generate_random_words, write_documents
from tests.support import create_df
from tillhouse.llm.documents import materialize_and_release_shuffles
from tillhouse.llm.tables import DOCUMENTS


def write_benchmark(data_dir, texts):
    items = {
        "item_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(16)

    def make_sentence(n_words):
        return " ".join(
            "".join(rng.choices("ta ri mon sel ku pa dor".split(), k=4))
            for _ in range(n_words)
        )

    original = make_sentence(200)
    notice = make_sentence(12)
    unique_line = make_sentence(40)
    item = make_sentence(20)
    rewrapped = "\n".join(
        " ".join(original.split()[start : start + 20]) for start in range(0, 200, 20)
    )
    texts = [
        original,
        f"{make_sentence(40)}\n{notice}",
        f"{notice} today\n{unique_line}",
        None,
        "12 34",
        original,
        rewrapped,
    ]
    texts.append(f"{make_sentence(30)} {item} {make_sentence(30)}")
    write_benchmark(tmp_path, [item])
    rows = [
        (doc_id, text, "xx", None, len(text or ""), "mine")
        for doc_id, text in enumerate(texts)
    ]
    docs = create_df(
        spark, rows + rows[:1], f"{DOCUMENTS.schema.toDDL()}, score string"
    )

    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            not ids_by_stage
            or docs.dtypes == create_df(spark, [], DOCUMENTS.schema).dtypes
        )
        docs = materialize_and_release_shuffles(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage.append([row["doc_id"] for row in sort_by_id(docs)])
    assert ids_by_stage == [
        [0, 0, 1, 2, 5, 6, 7],
        [0, 0, 1, 2, 6, 7],
        [0, 1, 2, 7],
        [0, 1, 2],
        [0, 1, 2],
    ]
    last_row = sort_by_id(docs)[-1]
    assert (last_row["text"], last_row["n_chars"], last_row["round_trip"]) == (
        unique_line,
        len(unique_line),
        True,
    )
    assert last_row["n_tokens"] == len(last_row["ids"]) > 40


def test_detects_benchmark_item_after_line_dedup_removes_one_of_its_lines(
    spark, tmp_path
):
    rng = random.Random(17)
    first_line, second_line, prefix, suffix = (
        " ".join(generate_random_words(rng, size)) for size in (10, 30, 40, 40)
    )
    write_benchmark(tmp_path, [f"{first_line}\n{second_line}"])
    data_dir = write_documents(
        tmp_path, [first_line, "\n".join([prefix, first_line, second_line, suffix])]
    )
    docs = materialize_and_release_shuffles(
        corpus_pipeline.drop_similar_lines(
            spark, DOCUMENTS.read(spark, data_dir), data_dir
        ),
        "lines",
    )
    assert [row["text"] for row in sort_by_id(docs)] == [
        first_line,
        "\n".join([prefix, second_line, suffix]),
    ]
    assert [
        row["doc_id"]
        for row in sort_by_id(corpus_pipeline.drop_contaminated(spark, docs, data_dir))
    ] == [0]


def test_line_dedup_does_not_broadcast_per_line_rows(spark, tmp_path, monkeypatch):
    row_counts, original_broadcast = [], broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    rng = random.Random(18)
    lines = [" ".join(generate_random_words(rng, 10)) for _ in range(2000)]
    duplicated_lines = lines[::2]
    unique_lines = lines[1::2]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (
            duplicated_lines,
            lines,
            [f"{line} edited" for line in duplicated_lines],
        )
    ]
    data_dir = write_documents(tmp_path, texts)
    deduped_df = corpus_pipeline.drop_similar_lines(
        spark, DOCUMENTS.read(spark, data_dir), data_dir
    )
    assert [row["text"].split("\n") for row in sort_by_id(deduped_df)] == [
        duplicated_lines,
        unique_lines,
    ]
    assert max(row_counts) < len(duplicated_lines) / 10


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_benchmark(tmp_path, [])
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
