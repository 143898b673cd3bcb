import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, write_documents
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.llm.tables import DOCUMENTS

FRAGMENTS = [
    *"ab é\t\n▁ﬁ①㍿Ｋ漢😀🧿\0\xa0\u200b\u0301¨",
    "  ",
    "the",
    "e\u0301",
    "ｶﾞ",
    "\u1112\u1161\u11ab",
    "<s>",
    "①②",
]


def encode_protobuf_field(field_number, payload):
    """Encode `payload` as a length-delimited protobuf field."""
    size, length_prefix = len(payload), b""
    while size > 127:
        size, length_prefix = size >> 7, length_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + length_prefix + bytes([size]) + payload


def model_variants():
    """Return protobuf fields to append to the stock model to add a character map and other settings."""
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    remove_extra_whitespace = b"\x20\x01"
    no_dummy_prefix = b"\x18\x00"
    whitespace_as_suffix = b"\xc0\x01\x01"
    user_defined = b"\x18\x04"
    return {
        "stock": b"",
        "mapped": encode_protobuf_field(3, nfkc),
        "squeezed": encode_protobuf_field(3, nfkc + remove_extra_whitespace),
        "unprefixed": encode_protobuf_field(3, nfkc + no_dummy_prefix),
        "suffixed": encode_protobuf_field(3, remove_extra_whitespace)
        + encode_protobuf_field(2, whitespace_as_suffix),
        "symbol": encode_protobuf_field(3, nfkc)
        + encode_protobuf_field(
            1, encode_protobuf_field(1, "①②".encode()) + user_defined
        ),
        "across_words": encode_protobuf_field(
            1, encode_protobuf_field(1, "a▁b".encode()) + user_defined
        ),
    }


@pytest.fixture(scope="module")
def stock():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()


@pytest.mark.parametrize("variant", model_variants())
def test_ids_and_offsets_match_sentencepiece(stock, variant):
    model_proto = stock + model_variants()[variant]
    model = PieceModel(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))).encode()
        for _ in range(1500)
    ]
    # The last two inputs are deliberately invalid UTF-8.
    for text in [*texts, b"a\xffb", b"\x80 \xe2\x96"]:
        ids, offsets = model.encode(text, add_eos=False)
        expected = processor.encode_as_offset_mapping(text)
        assert (ids.tolist(), list(zip(offsets, offsets[1:]))) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_offsets_cover_original_text_and_ids_round_trip(spark, stock):
    model = PieceModel(stock)
    texts = [*EDGE_CASE_TEXTS, "long " * 50_000, "x" * 20_000]
    rows = sort_by_id(
        decode_pieces(
            encode_pieces(documents(spark, texts), model, add_bos=True), model
        )
    )
    for row, text in zip(rows, texts, strict=True):
        text_bytes, offsets = (text or "").encode(), row["offsets"]
        assert (row["ids"][0], row["ids"][-1], len(row["ids"]) + 1) == (
            1,
            2,
            len(offsets),
        )
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(offsets, offsets[1:]))
            == text_bytes
        )
        assert row["decoded"] == (text or "")


def test_verification_flags_text_changed_by_normalization(spark, stock):
    rows = sort_by_id(
        encode_pieces(
            documents(spark, ["a b", None, "a▁b"]), PieceModel(stock), verify=True
        )
    )
    assert [row["round_trip"] for row in rows] == [True, True, False]


def test_invalid_ids_decode_to_null(spark, stock):
    ids_df = create_df(
        spark,
        enumerate([None, [264, None], [99_999], [-1], [], [264]]),
        "doc_id long, ids array<int>",
    )
    assert [
        row["decoded"] for row in sort_by_id(decode_pieces(ids_df, PieceModel(stock)))
    ] == [None] * 4 + ["", "a"]


def test_query_matches_sentencepiece(spark, sample_data, stock, tmp_path):
    processor = SentencePieceProcessor(model_proto=stock)
    texts = (
        [row["text"] for row in sort_by_id(DOCUMENTS.read(spark, sample_data))]
        + EDGE_CASE_TEXTS
        + FRAGMENTS
    )
    for row, text in zip(
        sort_by_id(queries.piece_round_trip(spark, write_documents(tmp_path, texts))),
        texts,
        strict=True,
    ):
        ids = processor.encode(text or "", add_eos=True)
        values = " ".join(map(str, ids)), processor.decode(ids)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in values]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]
