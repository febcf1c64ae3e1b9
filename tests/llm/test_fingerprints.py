"""Test closed syncmer selection, fingerprint similarity and shared passage detection."""

from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from clickloom.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)

PAIRS_SCHEMA = "a STRING, b STRING"


def spark_xxhash64(values):
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode(), seed)
    return seed - (seed >> 63 << 64)


def find_closed_syncmer_positions(symbols, k, s):
    smer_hashes = [
        spark_xxhash64(symbols[pos : pos + s]) for pos in range(len(symbols) - s + 1)
    ]
    windows = (
        smer_hashes[pos : pos + k - s + 1] for pos in range(len(symbols) - k + 1)
    )
    return [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(
    "syncmers",
    [
        SyncmerConfig(),
        SyncmerConfig(3, 2),
        SyncmerConfig(3, 1),
        SyncmerConfig(12, 4, CHARACTER_PATTERN),
    ],
)
def test_anchors_match_reference_implementation(spark, syncmers):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(1, 14))]
    docs = add_conflicting_columns(documents(spark, texts), "hash", "position")
    k, s = syncmers.k, syncmers.s
    for text, anchors in docs.select("text", syncmers.anchors("text")).collect():
        symbols = (
            list(text or "") if syncmers.symbol == CHARACTER_PATTERN else words(text)
        )
        positions = [anchor.position for anchor in anchors]
        assert positions == find_closed_syncmer_positions(symbols, k, s)
        assert all(b - a <= k - s for a, b in pairwise(positions))
        kmer_hashes = {(tuple(symbols[pos : pos + k]), value) for value, pos in anchors}
        assert (
            len(kmer_hashes)
            == len(dict(kmer_hashes))
            == len({value for _, value in kmer_hashes})
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    base = words(generate_text(1, 2000))
    unrelated = words(generate_text(2, 2000))
    variants = [
        base,
        base[1000:] + base[:1000],
        base[:1000] + unrelated[:1000],
        unrelated,
    ]
    pairs = [(" ".join(base), "\n".join(variant)) for variant in variants]
    pairs += [(None, ""), ("short", "short"), ("short", "other"), ("", "short")]
    syncmers = SyncmerConfig()
    similarity_col = jaccard_similarity(
        syncmers.fingerprint("a"), syncmers.fingerprint("b")
    )
    pairs_df = spark.createDataFrame(pairs, PAIRS_SCHEMA)
    expected = [
        1,
        pytest.approx(1, abs=0.01),
        pytest.approx(1 / 3, abs=0.03),
        0,
        1,
        1,
        0,
        0,
    ]
    assert [row[0] for row in pairs_df.select(similarity_col).collect()] == expected
    assert (
        pairs_df.select(jaccard_similarity("a", F.lit(None).cast("string"))).first()[0]
        is None
    )
    assert pairs_df.limit(0).select(similarity_col).collect() == []


def test_moved_passages_are_located_in_both_texts(spark):
    base = words(generate_text(1, 300))
    unrelated = words(generate_text(2, 100))
    rearranged = unrelated[:30] + base[200:260] + unrelated[30:] + base[10:50]
    pairs = [
        (" ".join(base), " ".join(rearranged)),
        (None, generate_text(3, 50)),
        ("a " * 900, "a " * 900),
    ]
    passages_df = spark.createDataFrame(pairs, PAIRS_SCHEMA).select(
        SyncmerConfig().shared_passages("a", "b")
    )
    (passages,), (null_text_passages,), (repetitive_passages,) = passages_df.collect()
    assert [p.left_start - p.right_start for p in passages] == [10 - 160, 200 - 30]
    for (left, right, length), copied_length in zip(passages, (40, 60)):
        assert base[left : left + length] == rearranged[right : right + length]
        assert copied_length - 6 <= length <= copied_length
    assert null_text_passages == [] and len(repetitive_passages) < 900
