"""Byte-pair encoding by dynamic programming over text prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes. So exactly one of the tokens that end a prefix is compatible with the last token of
the preceding bytes. A table of these last tokens therefore encodes every prefix: backtrack from
any position to recover its ids. Appending bytes only extends the table, and an edit only changes
nearby entries.
"""

from __future__ import annotations

import math
import weakref
from array import array
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clickloom.llm.bpe_pieces import PreTokenizer

# Whitespace after a non-whitespace character always starts a piece, regardless of context.
_NEXT_BOUNDARY = regex.compile(r"\S\s")
_LAST_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)

START = -1
ID_BYTES = 4
MAX_CACHE_ENTRIES = 1 << 19
# Pieces up to this length in bytes use the shared prefix cache.
SHORT_PIECE_LENGTH = 48


def encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, restoring any invalid bytes that were escaped during decoding."""
    return text.encode(errors="surrogateescape")


class _BoundedCache(dict):
    """Cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes | bool:
        value = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= SHORT_PIECE_LENGTH:
            self[key] = value
        return value


def _pack_ids(ids: Sequence[int]) -> bytes:
    return array("i", ids).tobytes()


class PrefixEncoder:
    """BPE encoder backed by a rank table, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = {START: b"", **{rank: token for token, rank in ranks.items()}}
        self._packed_ranks = {token: _pack_ids([rank]) for token, rank in ranks.items()}
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        # Avoid a reference cycle so a worker frees the caches as soon as its task ends.
        weak_self = weakref.proxy(self)
        self._valid = _BoundedCache(lambda pair: weak_self._stay_apart(pair))
        self._prefixes = _BoundedCache(lambda prefix: weak_self._encode_prefix(prefix))
        self._pieces = _BoundedCache(lambda piece: weak_self._encode_piece(piece))
        self._splitter = PreTokenizer()

    def encode(self, text: str) -> np.ndarray:
        """Encode one text to token ids."""
        return self.encode_all([encode_utf8(text)])[0]

    def encode_all(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode a batch of texts to token ids, processing each distinct piece only once."""
        pieces = self._splitter.split(texts)
        dict_array = pieces.values.dictionary_encode()
        encodings = list(
            map(self._pieces.__getitem__, dict_array.dictionary.to_numpy(False))
        )
        packed_ids = pa.array(encodings, pa.large_binary()).take(dict_array.indices)
        ids_per_text = pa.LargeListArray.from_arrays(pieces.offsets, packed_ids)
        joined = pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(ids, np.int32) for ids in joined.to_pylist()]

    def table(self, text: str) -> list[int]:
        """Return, for each byte of the text, the last token of the piece prefix ending there."""
        return [
            token for piece in self._split(text) for token in self.last_tokens(piece)
        ]

    def last_tokens(self, piece: bytes, precomputed: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of a piece, resuming after ``precomputed``."""
        table = [START, *precomputed]
        position = len(precomputed)
        for end, (token, size) in self._endings.iter(piece.decode("latin-1")):
            if end == position and self._valid[_pack_ids([table[-size], token])]:
                table.append(token)
                position += 1
        # A piece in the vocabulary is a single token, even if no merge sequence produces it.
        table[-1] = self._ranks.get(piece, table[-1])
        return table[1:]

    def backtrack(self, table: Sequence[int]) -> list[int]:
        """Reconstruct the token ids from a last-token table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace ``text[start:end]``, and recompute the table only for the pieces around it."""
        before = _LAST_BOUNDARY.search(text, 0, start)
        after = _NEXT_BOUNDARY.search(text, end)
        left = before.start() + 1 if before else 0
        right = after.start() + 1 if after else len(text)

        new_table = table[: len(encode_utf8(text[:left]))]
        old_pieces = iter(self._split(text[left:right]))
        for piece in self._split(text[left:start] + replacement + text[end:right]):
            old_piece = next(old_pieces, b"")
            reusable = max(len(commonprefix([piece, old_piece])) - 1, 0)
            new_table += self.last_tokens(
                piece, table[len(new_table) : len(new_table) + reusable]
            )
            if piece != old_piece:
                old_pieces = iter(())
        new_table += table[len(table) - len(encode_utf8(text[right:])) :]
        return text[:start] + replacement + text[end:], new_table

    def _split(self, text: str) -> list[bytes]:
        return self._splitter.split([encode_utf8(text)]).values.to_pylist()

    def _encode_piece(self, piece: bytes) -> bytes:
        if len(piece) > SHORT_PIECE_LENGTH:
            return _pack_ids(self.backtrack(self.last_tokens(piece)))
        return self._packed_ranks.get(piece) or self._encode_prefix(piece)

    def _encode_prefix(self, prefix: bytes) -> bytes:
        """Apply the :meth:`last_tokens` recurrence top-down, computing only required prefixes."""
        get_packed_rank = self._packed_ranks.get
        for offset in range(len(prefix)):
            if token := get_packed_rank(prefix[offset:]):
                ids = self._prefixes[prefix[:offset]] + token
                if self._valid[ids[-2 * ID_BYTES :]]:
                    return ids
        return b""

    def _stay_apart(self, packed_ids: bytes) -> bool:
        """Check whether merging the tokens' bytes, lowest rank first, reproduces the tokens."""
        tokens = [
            self._tokens[rank] for rank in array("i", packed_ids) if rank != START
        ]
        data, get_rank = b"".join(tokens), self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        merge_ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while (min_rank := min(merge_ranks, default=math.inf)) < math.inf:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == tokens
