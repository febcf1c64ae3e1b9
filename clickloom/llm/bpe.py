"""Encode text to byte-level BPE token ids, decode ids, and update encodings incrementally.

Rows are processed independently, so document ids may be null or duplicated. Null or empty text
produces no tokens. Special tokens are not supported: they are encoded as ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.bpe_prefixes import PrefixEncoder, encode_utf8
from clickloom.llm.expressions import text_or_empty
from clickloom.llm.tasks import batch_by_bytes, map_rows
from clickloom.sources import files
from clickloom.workspace import ensure_min_partitions

MAX_IDS = 1 << 21
# Bytes of text to pre-tokenize per batch. Larger batches use more memory without being faster.
BATCH_BYTES = 512 << 10


class Tokenizer:
    """Byte-level BPE tokenizer that broadcasts its ranked vocabulary to the executors."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_IDS:
            raise ValueError(f"ranks must be distinct numbers from 0 to {MAX_IDS - 1}")
        worker_state = SimpleNamespace(ranks=dict(ranks), encoder=None)
        self._shared = spark.sparkContext.broadcast(worker_state)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a tokenizer from a rank file with one base64 token and its rank per line."""
        lines = filter(None, map(str.split, files.read_text(spark, path).splitlines()))
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs_df: DataFrame, decoded: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids``, optionally with ``decoded`` bytes, in one pass."""
        broadcast = self._shared

        def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            encoder = _get_cached_encoder(broadcast)
            decode = _build_decoder(broadcast.value.ranks)
            for batch in batch_by_bytes(rows, BATCH_BYTES):
                doc_ids, texts = zip(*batch)
                for doc_id, ids in zip(doc_ids, encoder.encode_all(texts)):
                    yield doc_id, ids, decode(ids) if decoded else None

        encoded_df = map_rows(
            _texts(docs_df),
            encode_partition,
            "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY",
        )
        return encoded_df if decoded else encoded_df.drop("decoded")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``decoded`` bytes (null if any token id is null or unknown)."""
        broadcast = self._shared

        def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            decode = _build_decoder(broadcast.value.ranks)
            return (
                (doc_id, None if ids is None else decode(ids)) for doc_id, ids in rows
            )

        df = encoded_df.select(
            F.col("doc_id").cast("long"), F.col("ids").try_cast("ARRAY<INT>")
        )
        return map_rows(df, decode_partition, "doc_id BIGINT, decoded BINARY")

    def encode_for_editing(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text``, ``ids`` and ``last_tokens`` (last token per byte prefix)."""
        broadcast = self._shared

        def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            encoder = _get_cached_encoder(broadcast)
            for doc_id, text in rows:
                table = encoder.table(_decode_utf8(text))
                yield doc_id, text, encoder.backtrack(table), table

        return _map_rows_with_text(_texts(docs_df), encode_partition)

    def edit(self, edits_df: DataFrame) -> DataFrame:
        """Apply one edit to each row from :meth:`encode_for_editing`, returning the same schema.

        Code points in ``[start, end)`` are replaced with ``replacement``. Both offsets are
        zero-based and clamped to the text. A null offset means the end of the text, so two nulls
        append; a null replacement is treated as empty. The result is identical to re-encoding the
        edited text.
        """
        broadcast = self._shared

        def edit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            encoder = _get_cached_encoder(broadcast)
            for doc_id, text_bytes, table, start, end, replacement in rows:
                text = _decode_utf8(text_bytes)
                start = len(text) if start is None else min(max(start, 0), len(text))
                end = len(text) if end is None else min(max(end, start), len(text))
                table = encoder.table(text) if table is None else table
                text, table = encoder.edit(
                    text, table, start, end, _decode_utf8(replacement)
                )
                yield doc_id, encode_utf8(text), encoder.backtrack(table), table

        df = edits_df.select(
            F.col("doc_id").cast("long"),
            text_or_empty().cast("binary"),
            "last_tokens",
            "start",
            "end",
            text_or_empty("replacement").cast("binary"),
        )
        return _map_rows_with_text(df, edit_partition)


def _texts(docs_df: DataFrame) -> DataFrame:
    return ensure_min_partitions(
        docs_df.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary"))
    )


def _decode_utf8(text_bytes: bytes) -> str:
    return text_bytes.decode(errors="surrogateescape")


def _map_rows_with_text(df: DataFrame, partition_func: Callable) -> DataFrame:
    schema = "doc_id BIGINT, text BINARY, ids ARRAY<INT>, last_tokens ARRAY<INT>"
    return map_rows(df, partition_func, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _get_cached_encoder(broadcast: Broadcast) -> PrefixEncoder:
    """Return the worker's encoder, stored on the broadcast value so tasks reuse its caches."""
    worker_state = broadcast.value
    worker_state.encoder = worker_state.encoder or PrefixEncoder(worker_state.ranks)
    return worker_state.encoder


def _build_decoder(
    ranks: Mapping[bytes, int],
) -> Callable[[Sequence[int]], bytes | None]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
    separator = pa.scalar(b"")

    def decode(ids: Sequence[int]) -> bytes | None:
        try:
            parts = tokens.take(pa.array(ids, pa.int32()))
        except IndexError:
            return None
        return pc.binary_join(
            pa.ListArray.from_arrays([0, len(ids)], parts), separator
        )[0].as_py()

    return decode
