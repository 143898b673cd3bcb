"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_MARK = "▁".encode()

_SPACE = ord(" ")


@dataclass(frozen=True)
class Normaliser:
    """The normalisation settings of a SentencePiece model.

    `character_map` is the precompiled character map: the size of a double-array trie, the trie itself, and the
    null-terminated replacements its leaves point to. `symbols` are user-defined pieces, which the map must not change.
    """

    character_map: bytes = b""
    symbols: tuple[bytes, ...] = ()
    adds_space: bool = True
    squeezes_spaces: bool = True
    marks_spaces: bool = True
    space_comes_last: bool = False

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's source offset in `text`, followed by the end offset."""
        data, offsets = self._mapped(text)
        end = len(text)
        if self.squeezes_spaces:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if not text or (self.squeezes_spaces and not len(data)):
            return b"", np.array([end])

        space = WORD_MARK if self.marks_spaces else b" "
        offsets = np.repeat(offsets, np.where(data == _SPACE, len(space), 1))
        result = data.tobytes().replace(b" ", space)
        if self.adds_space and not self.space_comes_last:
            start = offsets[0] if self.squeezes_spaces else 0
            result = space + result
            offsets = np.concatenate(([start] * len(space), offsets))
        size = len(result)
        while self.squeezes_spaces and result.endswith(space, 0, size):
            size -= len(space)
            end = offsets[size]
        suffix = space if self.adds_space and self.space_comes_last else b""
        return result[:size] + suffix, np.concatenate(
            (offsets[:size], [end] * (len(suffix) + 1))
        )

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Apply greedy longest-prefix replacements and return the output bytes with their source offsets."""
        source = np.frombuffer(text, np.uint8)
        is_char_start = source & 0xC0 != 0x80
        char_offsets = np.maximum.accumulate(np.arange(len(source)) * is_char_start)
        rules = {
            start: rule for start, *rule in self._longest_rules(source, is_char_start)
        }
        rules |= {
            start: rule
            for start, *rule in (
                *self._protected(text),
                *_invalid_utf8_replacements(text),
            )
        }
        if not rules:
            return source, char_offsets
        parts, offsets, cursor = [], [], 0
        for start, (end, replacement) in sorted(rules.items()):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
                offsets += [
                    char_offsets[cursor:start],
                    np.full(len(replacement), start),
                ]
                cursor = end
        return np.frombuffer(b"".join(parts) + text[cursor:], np.uint8), np.concatenate(
            [*offsets, char_offsets[cursor:]]
        )

    def _longest_rules(
        self, source: np.ndarray, is_char_start: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for each character map match, shortest first.

        The trie traversal is vectorised over all start positions.
        """
        if not self.character_map:
            return
        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, 4)

        def get_child_offset(unit: np.ndarray) -> np.ndarray:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        starts, length = np.flatnonzero(is_char_start), 0
        nodes = np.full(len(starts), get_child_offset(units[0]))
        source = np.append(source, np.uint8(0))
        while len(starts):
            labels = source[starts + length]
            nodes = nodes ^ labels
            is_match = (units[nodes] & 0x800000FF == labels) & (labels != 0)
            starts = starts[is_match]
            matched_units = units[nodes[is_match]]
            length = length + 1
            nodes = nodes[is_match] ^ get_child_offset(matched_units)
            has_leaf = matched_units & 0x100 != 0
            replacement_offsets = (units[nodes[has_leaf]] & 0x7FFFFFFF) + 4 + trie_bytes
            for start, offset in zip(
                starts[has_leaf].tolist(), replacement_offsets.tolist()
            ):
                yield start, start + length, self.character_map[
                    offset : self.character_map.index(0, offset)
                ]

    def _protected(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        if self.symbols and self.character_map:
            symbol_pattern = b"|".join(
                map(re.escape, sorted(self.symbols, key=len, reverse=True))
            )
            for match in re.finditer(b"(?=(%b))" % symbol_pattern, text):
                yield match.start(1), match.end(1), match[1]


def _invalid_utf8_replacements(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield a rule for each invalid UTF-8 byte that maps it to the Unicode replacement character."""
    sanitised = text.decode(errors="surrogateescape").encode(errors="replace")
    if sanitised != text:
        for offset in np.flatnonzero(
            np.frombuffer(sanitised, np.uint8) != np.frombuffer(text, np.uint8)
        ).tolist():
            yield offset, offset + 1, "\N{REPLACEMENT CHARACTER}".encode()
