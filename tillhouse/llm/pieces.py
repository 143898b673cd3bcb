"""SentencePiece encoding and decoding, with byte offsets that map each piece back to the original text.

Text is normalised here using the model's precompiled character map, so the source offset of each normalised byte is
known. The sentencepiece library then tokenizes the result with its own normalisation disabled, and piece boundaries
are mapped back to source offsets. The ids match the library's. Neither encoding nor decoding requires a shuffle.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import with_batch_columns, make_batch_function
from tillhouse.llm.piece_normaliser import WORD_MARK, Normaliser

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED, _BYTE = 1, 3, 4, 6
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Appended to a model, this normaliser spec clears the character map and disables the dummy prefix and space removal.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Limits for the per-task token cache: number of words, and characters per word.
CACHED_WORDS, CACHED_WORD_CHARS = 200_000, 32
DECODE_ROWS = 256

_WORD = re.compile("▁*[^▁]+|▁+")


class PieceModel:
    """A serialisable SentencePiece model that tasks load lazily."""

    def __init__(self, model_proto: bytes):
        self._serialised = model_proto
        fields = list(_parse_protobuf_fields(model_proto))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        self._normaliser = Normaliser(
            normaliser_spec.get(_CHARACTER_MAP, b""),
            tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            *(
                bool(normaliser_spec.get(option, True))
                for option in (_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
            ),
            bool(trainer_spec.get(_SPACE_AS_SUFFIX)),
        )
        piece_sizes = [
            1 if piece.get(_PIECE_TYPE) == _BYTE else len(piece[_PIECE_TEXT])
            for piece in pieces
        ]
        self._piece_bytes = np.array(piece_sizes)
        # If no BPE merge crosses a word boundary, words can be tokenized independently and cached.
        vocab = {piece[_PIECE_TEXT] for piece in pieces}
        respects_word_boundaries = all(_WORD.fullmatch(text.decode()) for text in vocab)
        self._by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and WORD_MARK in vocab
            and respects_word_boundaries
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a model file. The path only needs to be accessible to the calling process."""
        return cls(Path(path).read_bytes())

    def encode(
        self, text: bytes, add_bos: bool = False, add_eos: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of UTF-8 `text` and each piece's starting byte offset, followed by the end offset."""
        normalised, source_offsets = self._normaliser.apply(text)
        normalised = normalised.decode()
        words = _WORD.findall(normalised) if self._by_word else [normalised]
        ids = np.frombuffer(b"".join(map(self._segments.__getitem__, words)), np.int32)
        piece_sizes = self._piece_bytes[ids]
        processor = self._segments.processor
        if len(unk_indices := np.flatnonzero(ids == processor.unk_id())):
            surface_forms = processor.encode(normalised, out_type=str)
            piece_sizes[unk_indices] = [
                len(surface_forms[index].encode()) for index in unk_indices
            ]
        bos_ids = [processor.bos_id()] * add_bos
        eos_ids = [processor.eos_id()] * add_eos
        boundaries = np.cumsum(
            np.concatenate(([0] * (1 + add_bos), piece_sizes, [0] * add_eos)),
            dtype=np.int64,
        )
        return np.concatenate((bos_ids, ids, eos_ids)).astype(np.int32), source_offsets[
            boundaries
        ].astype(np.int32)

    def decode(self, ids: list[int]) -> str | None:
        """Decode token ids to text, or return None if any id is outside the vocabulary."""
        try:
            return self._decoder.decode(ids)
        except IndexError:
            return None

    @cached_property
    def _segments(self) -> "_Segments":
        return _Segments(
            SentencePieceProcessor(model_proto=self._serialised + _NO_NORMALISATION)
        )

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)


class _Segments(dict):
    """A bounded cache from normalised text to packed token ids that tokenizes on a cache miss."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self.processor = processor

    def __missing__(self, text: str) -> bytes:
        ids = np.array(self.processor.encode(text), np.int32).tobytes()
        if len(self) < CACHED_WORDS and len(text) <= CACHED_WORD_CHARS:
            self[text] = ids
        return ids


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, adding its token `ids` and their UTF-8 byte `offsets`.

    Piece i covers the bytes from ``offsets[i]`` up to ``offsets[i + 1]``. The span is empty for BOS and EOS, and for
    all but the last piece of a single source character. Null or empty text yields only BOS and EOS, if enabled.
    With `verify`, the same pass decodes the ids and adds `round_trip`: whether the result equals the original text.
    """

    def encode_text(text: bytes) -> tuple:
        ids, offsets = model.encode(text, add_bos, add_eos)
        return (
            (ids, offsets, model.decode(ids.tolist()).encode() == text)
            if verify
            else (ids, offsets)
        )

    return with_batch_columns(
        docs,
        "ids array<int>, offsets array<int>" + ", round_trip boolean" * verify,
        make_batch_function(encode_text),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into `decoded`, which is null if the array is null or has a null or out-of-range id."""

    def decode_ids(ids: pa.Array | None) -> str | None:
        return (
            None
            if ids is None or ids.null_count
            else model.decode(ids.to_numpy().tolist())
        )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_ROWS):
                id_arrays = (ids.values for ids in batch[start : start + DECODE_ROWS])
                yield pa.array(map(decode_ids, id_arrays), pa.string())

    return df.withColumn("decoded", decode_batches("ids"))


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
