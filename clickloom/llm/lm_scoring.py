"""Score documents with a GRU language model trained on the corpus.

Tokens are ASCII-lowercased words followed by an end-of-sequence (EOS) token, stored as the empty
string. The network predicts symbols: EOS, one of the most frequent words, or a suffix bucket hashed
from the word's last two bytes. A bucket's probability is split among its words and one unknown word
in proportion to their smoothed counts. The model therefore defines a distribution over the full
vocabulary, which stays in a DataFrame and can be arbitrarily large.

Both the counts and the network are fitted on every training document. Each task trains a replica of
the network on its own partition, and Spark averages the replicas after each training phase.
Successive phases use increasingly large subsets of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import text_or_empty
from clickloom.llm.gru import Gru
from clickloom.workspace import materialize, ensure_min_partitions

SMOOTHING = 0.1
CHUNK_BYTES = 16 << 20
MAX_COMMON_WORD_LENGTH = 64

# One (document hash buckets, learning rate) pair per training phase. There are 16 buckets in total.
TRAINING_PHASES = ((range(0, 1), 0.02), (range(1, 4), 0.02), (range(4, 16), 0.01))


@dataclass(frozen=True)
class ModelSize:
    """Model size hyperparameters. The cost per token grows with ``hidden`` and ``words``.

    Attributes:
        hidden: Size of the GRU hidden state.
        words: Number of tokens with a dedicated symbol.
        endings: Number of suffix buckets shared by all other words.
        classes: Maximum number of classes in the output softmax.
        common_words: Maximum number of words whose counts are broadcast. The remaining counts are
            looked up with a join, so values above ``words`` do not affect the scores.
    """

    hidden: int = 16
    words: int = 384
    endings: int = 128
    classes: int = 16
    common_words: int = 1 << 18


@dataclass(frozen=True)
class _SymbolVocabulary:
    """Maps tokens to symbol ids: EOS first, then the frequent words, then the suffix buckets."""

    words: pa.Array
    endings: int

    def symbols(self, tokens: pa.Array, ranks: np.ndarray | None = None) -> np.ndarray:
        """Return each token's symbol id, optionally reusing ``ranks`` from a longer word list."""
        ranks = _ranks(tokens, self.words) if ranks is None else ranks
        is_frequent = (ranks >= 0) & (ranks < len(self.words))
        return np.where(
            is_frequent, ranks, len(self.words) + _endings(tokens, self.endings)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: Every training ``word`` with its suffix bucket (``ending``) and ``count``.
        common: Broadcast Arrow table of the most frequent words in ``counts``.
        masses: Total smoothed count of the words mapped to each symbol.
    """

    size: ModelSize
    counts: DataFrame
    common: Broadcast
    train_tokens: int
    distinct_tokens: int
    alphabet: _SymbolVocabulary
    masses: np.ndarray
    network: Gru
    parameters: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: DataFrame, size: ModelSize, seed: int = 0
    ) -> LanguageModel:
        """Build a model with an untrained network from materialized word counts."""
        token_counts, distinct_counts = np.zeros((2, size.endings), np.int64)
        for bucket, *totals in (
            counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            token_counts[bucket], distinct_counts[bucket] = totals
        common = _get_most_common_words(counts, max(size.common_words, size.words))
        frequent = common.slice(0, size.words)
        word_masses = frequent["count"].to_numpy() + SMOOTHING
        excluded_masses = np.bincount(
            frequent["ending"].to_numpy(),
            word_masses * (word_masses > SMOOTHING),
            size.endings,
        )
        masses = np.concatenate(
            (
                word_masses,
                token_counts + SMOOTHING * (distinct_counts + 1) - excluded_masses,
            )
        )
        network = Gru(masses, size.hidden, size.classes)
        return cls(
            size,
            counts,
            counts.sparkSession.sparkContext.broadcast(common),
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            _SymbolVocabulary(
                pa.array(frequent["word"].to_pylist(), pa.binary()), size.endings
            ),
            masses,
            network,
            network.initial_parameters(seed),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, even if its ``doc_id`` is null or duplicated.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10
            probability under the smoothed unigram model (``base_score``) and the full model
            (``score``). A null or empty text is a single EOS token.
        """
        score_fn = partial(
            _score_batches,
            self.common,
            self.alphabet,
            self.masses,
            self.network,
            self.parameters,
        )
        texts = ensure_min_partitions(
            docs.select(_terminated_text(), F.col("doc_id").cast("long"))
        )
        scored = texts.mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        # Words missing from the broadcast were scored as unknown; correct them from the full counts.
        rare_scores = (
            scored.selectExpr("row", "explode(rare_words) AS word")
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_score"),
            )
        )
        total_count_score = F.expr("count_score + zeroifnull(rare_score)")
        total_mass = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        return scored.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_common + zeroifnull(n_rare) AS n_known"),
            (total_count_score - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (total_count_score + F.col("symbol_score")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, size: ModelSize = ModelSize(), seed: int = 0
) -> LanguageModel:
    """Train a language model for one epoch. Input rows are not deduplicated.

    Ties in word count are broken by byte order. If ``docs`` is empty, every token is unknown.
    """
    texts = docs.select(_terminated_text())
    partial_counts = ensure_min_partitions(texts).mapInArrow(
        partial(_count_batches, size.endings), "word BINARY, ending INT, count BIGINT"
    )
    counts = partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    model = LanguageModel.from_counts(materialize(counts), size, seed)

    parameters = model.parameters
    bucket = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(16))
    for phase_buckets, rate in TRAINING_PHASES:
        train_fn = partial(
            _train_batches, model.alphabet, model.network, parameters, rate
        )
        parameters = _train_and_average(
            texts.where(bucket.isin(*phase_buckets)), train_fn, parameters
        )
    return replace(model, parameters=parameters)


def _terminated_text() -> Column:
    """Append a space to the text so that splitting it yields a trailing empty EOS token."""
    return F.concat(text_or_empty(), F.lit(" ")).alias("text")


def _get_most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return EOS followed by the top ``limit`` words by count, excluding overlong words."""
    candidates = counts.where(F.length("word").between(1, MAX_COMMON_WORD_LENGTH))
    histogram = candidates.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    # Filter on the minimum qualifying count so the top-k can skip the long tail.
    cutoff_index = min(
        np.cumsum(histogram["words"]).searchsorted(limit), len(histogram) - 1
    )
    min_count = histogram["count"][cutoff_index].as_py() if len(histogram) else 0
    top_words = (
        candidates.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
    )
    top_words = top_words.toArrow()

    eos_count = counts.where(F.length("word") == 0).agg(F.sum("count")).first()[0] or 0
    eos_row = pa.table(
        {"word": [b""], "ending": [0], "count": [eos_count]}, top_words.schema
    )
    return pa.concat_tables([eos_row, top_words]).combine_chunks()


def _train_and_average(
    texts: DataFrame, train_fn: partial, start: np.ndarray
) -> np.ndarray:
    """Train one replica per partition and average the parameters, weighted by token count."""
    replicas = texts.mapInArrow(train_fn, "tokens BIGINT, parameters ARRAY<FLOAT>")
    means = (
        replicas.selectExpr("tokens", "posexplode(parameters) AS (position, value)")
        .groupBy("position")
        .agg(F.expr("sum(tokens * CAST(value AS DOUBLE)) / sum(tokens) AS value"))
        .toArrow()
    )
    return (
        means.sort_by("position")["value"].to_numpy().astype(np.float32)
        if len(means)
        else start
    )


def _iter_tokenized_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield size-bounded chunks of whole documents together with their token lists."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        num_chunks = math.ceil(end_offsets[-1] / CHUNK_BYTES)
        starts = np.unique(
            end_offsets.searchsorted(
                np.arange(num_chunks) * end_offsets[-1] // num_chunks
            )
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            lowercased = pc.ascii_lower(
                pc.ascii_ltrim_whitespace(batch["text"][start:end])
            )
            yield batch[start:end], pc.ascii_split_whitespace(lowercased).cast(
                pa.list_(pa.binary())
            )


def _ranks(tokens: pa.Array, words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(tokens, words).fill_null(-1).to_numpy()


def _endings(tokens: pa.Array, endings: int) -> np.ndarray:
    """Hash each token's last two bytes into a suffix bucket. EOS maps to bucket 0."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1, 4 * tokens.offset)
    data = np.concatenate((np.zeros(2, np.uint8), np.frombuffer(data or b"", np.uint8)))
    ends, lengths = offsets[1:], np.diff(offsets)
    last_byte = data[ends + 1] * (lengths > 0)
    prev_byte = data[ends] * (lengths > 1)
    return (prev_byte.astype(np.int32) * 31 + last_byte) % endings


def _count_batches(
    endings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tokens in _iter_tokenized_chunks(batches):
        words, counts = pc.value_counts(tokens.values).flatten()
        yield pa.record_batch(
            {"word": words, "ending": _endings(words, endings), "count": counts}
        )


def _train_batches(
    alphabet: _SymbolVocabulary,
    network: Gru,
    start: np.ndarray,
    rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parameters = start.copy()
    streams = (
        alphabet.symbols(tokens.values) for _, tokens in _iter_tokenized_chunks(batches)
    )
    if num_tokens := network.train(parameters, streams, rate):
        yield pa.record_batch({"tokens": [num_tokens], "parameters": [parameters]})


_PARTIAL_SCORES_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, n_common BIGINT, count_score DOUBLE,
    symbol_score DOUBLE, rare_words ARRAY<BINARY>"""


def _score_batches(
    common: Broadcast,
    alphabet: _SymbolVocabulary,
    masses: np.ndarray,
    network: Gru,
    parameters: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document scores, where P(token) = smoothed count * P(symbol) / symbol mass."""
    counts = np.append(common.value["count"].to_numpy(), 0)
    log_counts = np.log10(counts + SMOOTHING)
    log_masses = np.log10(masses)
    for chunk, tokens in _iter_tokenized_chunks(batches):
        offsets = tokens.offsets.to_numpy()
        sum_by_document = partial(np.add.reduceat, indices=offsets[:-1])
        ranks = _ranks(tokens.values, common.value["word"])
        symbols = alphabet.symbols(tokens.values, ranks)
        rare_indices = np.flatnonzero(ranks < 0)
        log_likelihoods = network.log_likelihoods(parameters, symbols) / math.log(10)
        rare_offsets = rare_indices.searchsorted(offsets).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets).astype(np.int64),
                "n_common": sum_by_document((counts > 0)[ranks]),
                "count_score": sum_by_document(log_counts[ranks]),
                "symbol_score": log_likelihoods - sum_by_document(log_masses[symbols]),
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, tokens.values.take(rare_indices)
                ),
            }
        )
