"""Vectorized UTF-8 decoding and Unicode character classification."""

import sys
import unicodedata

import numpy as np

from kerbstone.llm.kernels.ragged import Ragged

OTHER, LETTER, NUMBER, SPACE = range(4)
UNKNOWN = 255

# Control characters with Unicode's White_Space property; all other whitespace is in category Z (separators).
SPACE_CONTROLS = "\t\n\x0b\x0c\r\x85"
# Letters and numbers added in Unicode 16, which the tokenizer libraries support but Python before 3.14 does not.
NEW_IN_UNICODE_16 = {
    LETTER: "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0",
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


class CharacterClasses:
    """Lazily populated lookup table from code point to character class."""

    def __init__(self):
        self._table = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        self._table[[ord(control) for control in SPACE_CONTROLS]] = SPACE
        for char_class, hex_ranges in NEW_IN_UNICODE_16.items():
            for hex_range in hex_ranges.split():
                endpoints = hex_range.split("-")
                self._table[int(endpoints[0], 16) : int(endpoints[-1], 16) + 1] = (
                    char_class
                )

    def of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._table.take(code_points)
        unknown_idx = np.flatnonzero(classes == UNKNOWN)
        for code_point in np.unique(code_points[unknown_idx]).tolist():
            category = unicodedata.category(chr(code_point))[0]
            self._table[code_point] = {"L": LETTER, "N": NUMBER, "Z": SPACE}.get(
                category, OTHER
            )
        classes[unknown_idx] = self._table[code_points[unknown_idx]]
        return classes


def decode_utf8(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the code points of each text and their byte offsets in ``texts.values``.

    Invalid UTF-8 decodes to arbitrary code points, so every byte belongs to exactly one code point.
    """
    data = texts.values
    is_char_start = (data & 0xC0) != 0x80
    is_char_start[texts.bounds[:-1][texts.lengths > 0]] = True
    starts = np.flatnonzero(is_char_start)
    code_points = data[starts].astype(np.int32)

    multibyte_idx = np.flatnonzero(code_points >= 0xC0)
    lead_bytes = code_points[multibyte_idx]
    offsets = starts[multibyte_idx]
    num_continuations = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    decoded = lead_bytes & (0x3F >> num_continuations)
    for i in range(1, num_continuations.max(initial=0) + 1):
        decoded = np.where(
            i <= num_continuations,
            decoded << 6 | data.take(offsets + i, mode="clip") & 0x3F,
            decoded,
        )
    code_points[multibyte_idx] = np.minimum(decoded, sys.maxunicode)
    return Ragged(code_points, np.searchsorted(starts, texts.bounds)), starts
