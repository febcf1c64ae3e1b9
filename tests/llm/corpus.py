"""Synthetic documents and pure-Python reference implementations shared across tests."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Names that may collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "_row",
    "size",
    "copies",
    "digest",
    "words",
    "count",
    "signature",
    "rank",
    "a.b `c`",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random alphabetic words with occasional line breaks."""
    rng = random.Random(seed)
    digit_map = str.maketrans("0123456789", "aetonirslm")
    tokens = (
        str(rng.randrange(vocabulary) + 100).translate(digit_map)
        for _ in range(num_words)
    )
    return "".join(token + rng.choice("         \n") for token in tokens).strip()


def mutate_text(text, seed, num_edits):
    """Randomly replace, delete or insert words in the text."""
    rng, tokens = random.Random(seed), words(text)
    for edit_index in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randrange(2)
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two  words",
    "\nTwo words\n",
    "Ünï ÉÀ 漢字かな 🙂🙂 no\u00a0break next\u0085line \x1f\x00",
    "a a a a a a a a\na a\na a\r\na a",
    "#*$%&|<> it's <|endoftext|> 1234567 \\ ' \"",
    "x" * 30_000,
    generate_text("long", 30_000),
]


def documents(spark, texts, source="web"):
    """Create a documents DataFrame with one row per text and IDs starting at 0."""
    return spark.createDataFrame(
        [(i, text, source) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def add_conflicting_columns(df, *extra_cols):
    exprs = (
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in [*CONFLICTING_COLUMNS, *extra_cols]
    )
    return df.selectExpr("*", *exprs)


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def shingles(text, shingle_size):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_similar_pairs(texts, shingle_size, threshold_pct):
    """Compare all texts and return the key pairs that meet the Jaccard similarity threshold."""
    shingle_sets = {key: shingles(text, shingle_size) for key, text in texts.items()}
    return {
        (a, b)
        for a in shingle_sets
        for b in shingle_sets
        if a < b
        and (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def smallest_in_component(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
