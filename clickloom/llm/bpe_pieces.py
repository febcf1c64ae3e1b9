"""Vectorized pre-tokenization: split texts into the pieces that BPE encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenization regex used to build the rank files. Each match is one piece.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)
_SURROGATES = slice(0xD800, 0xE000)
# Arrow treats these control characters as whitespace, but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


class PreTokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` by detecting character class transitions.

    Invalid UTF-8 bytes are treated as punctuation.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        code_points[_SURROGATES] = code_points[_SEPARATORS] = 0
        self._widths = np.digitize(code_points, [0, 0x80, 0x800, 0x10000]).astype(
            np.uint8
        )
        characters = _split_at_offsets(
            code_points.tobytes().decode("utf-32-le").encode(),
            np.append(0, np.cumsum(self._widths, dtype=np.int64)),
        ).cast(pa.large_string())
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        masks = [np.asarray(predicate(characters)) for predicate in predicates]
        self._kinds = np.select(masks, [LETTER, NUMBER, SPACE], OTHER).astype(np.uint8)

    def split(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        """Split each text into a list of pieces."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        joined = b"".join([*texts, b"\0"])
        data = np.frombuffer(joined, np.uint8)
        classes = np.frombuffer(
            bytearray(joined).translate(self._kinds[:256].tobytes()), np.uint8
        )
        classes[data >= 0x80] = self._kinds_beyond_ascii(texts)
        is_interior = np.ones(len(data), bool)
        is_interior[text_offsets] = False
        is_start = ~is_interior
        is_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run; if it is a space, it prefixes the next piece.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == SPACE) & is_start[1:] & is_interior[1:]
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                matches = matches[
                    (data[matches + offset] == byte) & is_interior[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        offsets = np.flatnonzero(is_start)
        return pa.LargeListArray.from_arrays(
            offsets.searchsorted(text_offsets), _split_at_offsets(joined, offsets)
        )

    def _kinds_beyond_ascii(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return, for each non-ASCII byte, the class of the character it belongs to."""
        decoded = (
            text.decode(errors="surrogateescape")
            for text in texts
            if not text.isascii()
        )
        code_points = np.frombuffer(
            "".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        non_ascii = code_points[code_points >= 0x80]
        return np.repeat(self._kinds[non_ascii], self._widths[non_ascii])


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
