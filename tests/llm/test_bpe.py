"""Test prefix-based BPE against tiktoken, and incremental edits against full re-encoding."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.bpe import Tokenizer
from clickloom.llm.bpe_pieces import SPLIT_PATTERN, PreTokenizer
from clickloom.llm.bpe_prefixes import PrefixEncoder, encode_utf8
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_STRATEGY = st.text() | st.text("aelrst'  \n\t\u00a0\x1c.=10é漢🙂", max_size=60)
# The last two fragments are deliberately invalid UTF-8.
FRAGMENTS = [
    *map(str.encode, "''strevmld1.  \n\0\x1c\x85\u3000é漢½🙂"),
    b"\xc3",
    b"\xa9",
]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE).read_text().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def expected(ranks):
    return build_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_tokenizer(spark)


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_texts, expected):
    rows_by_id = collect_by_id(queries.tokenize_documents(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        ids = expected(text)
        digests = (
            sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )
        assert rows_by_id[doc_id] == (doc_id, len(ids), *digests)


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
def test_encode_matches_tiktoken_for_arbitrary_text(encoder, expected, text):
    assert (
        encoder.encode(text).tolist()
        == expected(text)
        == encoder.backtrack(encoder.table(text))
    )


@settings(deadline=None, max_examples=1000)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join)))
def test_batch_split_matches_per_text_regex(splitter, texts):
    decoded = (text.decode(errors="surrogateescape") for text in texts)
    matches = [
        list(map(encode_utf8, regex.findall(SPLIT_PATTERN, text))) for text in decoded
    ]
    assert splitter.split(texts).to_pylist() == matches


def test_character_classes_match_tiktoken(splitter):
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    for prefix in "a1.":
        # These ranks merge the prefix with the next byte unless the pre-tokenizer splits them.
        merges = {
            prefix.encode() + byte: 256 + rank
            for byte, rank in SINGLE_BYTE_RANKS.items()
        }
        encode = build_tiktoken_encoding(SINGLE_BYTE_RANKS | merges).encode_ordinary
        counts = splitter.split(
            [encode_utf8(prefix + char) for char in chars]
        ).value_lengths()
        expected_counts = (
            1 if encode(prefix + char)[0] >= 256 else 2 for char in chars
        )
        assert not [
            char
            for char, a, b in zip(chars, counts.to_pylist(), expected_counts)
            if a != b
        ]


def test_encode_matches_tiktoken_for_arbitrary_ranks():
    rng = random.Random(0)
    for _ in range(60):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(15)
        )
        ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
        encoder = PrefixEncoder(ranks)
        reference = build_tiktoken_encoding(ranks)
        text, table = "", []
        for _ in range(30):
            text, table = encoder.edit(
                text, table, len(text), len(text), rng.choice("ab")
            )
            assert (
                encoder.encode(text).tolist()
                == encoder.backtrack(table)
                == reference.encode(text)
            )


@settings(deadline=None, max_examples=1000)
@given(text=TEXT_STRATEGY, replacement=TEXT_STRATEGY, data=st.data())
def test_incremental_edit_matches_rebuilt_table(encoder, text, replacement, data):
    start = data.draw(st.integers(0, len(text)))
    end = data.draw(st.integers(start, len(text)))
    edited_text = text[:start] + replacement + text[end:]
    result = encoder.edit(text, encoder.table(text), start, end, replacement)
    assert result == (edited_text, encoder.table(edited_text))


def test_edit_does_not_recompute_distant_entries(encoder):
    text = "alpha beta gamma delta epsilon"
    table = encoder.table(text)
    table[0] = table[-1] = None
    _, edited_table = encoder.edit(text, table, 13, 14, "xyz")
    assert edited_table[0] is edited_table[-1] is None


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "again", None)
    ] * 2
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "ids", "decoded"
    )
    encoded_df = tokenizer.encode(docs).cache()
    assert encoded_df.count() == len(rows)
    assert dict(encoded_df.collect()) == {
        i: expected(text or "") for i, text, _ in rows
    }
    assert dict(tokenizer.decode(encoded_df).collect()) == {
        i: (t or "").encode() for i, t, _ in rows
    }
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).collect() == []


def test_invalid_utf8_round_trips_and_invalid_ids_decode_to_null(spark, tokenizer):
    # Both inputs are deliberately malformed.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    assert tokenizer.encode(docs, decoded=True).first().decoded == b"a\xff \xc3"
    invalid_rows = [(1, None), (2, [0, None]), (3, [-1]), (4, [10**6])]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(invalid_rows, "doc_id INT, ids ARRAY<INT>")
    )
    assert [row.decoded for row in decoded_df.collect()] == [None] * 4


def test_stored_encodings_support_appends_and_edits(spark, tokenizer, expected):
    encoded_df = tokenizer.encode_for_editing(
        documents(spark, ["we token", None, "one two three"])
    )
    edits = [(0, None, None, "ize it"), (1, 5, 2, "new"), (2, -1, 4, None)]
    edits = spark.createDataFrame(
        edits, "doc_id INT, start INT, end INT, replacement STRING"
    )
    rows = sorted(tokenizer.edit(encoded_df.join(edits, "doc_id")).collect())
    assert [row.text for row in rows] == ["we tokenize it", "new", "two three"]
    assert all(row.ids == expected(row.text) for row in rows)


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, {b"a": 0})
