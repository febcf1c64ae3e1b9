"""Exact Jaccard self-join on word shingles using universe partitioning (Deng et al., 2015).

Sets of similar size share a band, and each band splits the hash universe into segments. Two
matching sets differ in at most ``allowance`` shingles. Each set allocates ``allowance + 1`` probes
across its segments: a segment's first probe finds sets with an identical subset, and its second
also finds those whose subset is one deletion away. By the pigeonhole principle, any allocation
finds every match, so each set picks the probes with the shortest posting lists. Candidate pairs
are then verified against their actual words.

Two optimizations keep the index small. Exact duplicates are represented by the document with the
smallest id. A set with more than ``allowance`` unique subsets can allocate all its probes at zero
cost: it has no match, so it is pruned before its deletion neighbourhoods are built.

Rows that share a ``doc_id`` are one document; if their texts differ, the one with the smallest
SHA-256 is used. Rows with a null id and texts without words never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.components import find_connected_components
from clickloom.llm.expressions import pack_rows, text_digest, text_or_empty, unpack_rows
from clickloom.llm.shingles import ShingleSimilarity
from clickloom.llm.tasks import map_rows
from clickloom.operators.lookup import join_lookup, broadcast_if_small
from clickloom.workspace import (
    Materializer,
    checkpoint,
    materialize,
    ensure_min_partitions,
    temporary_tables,
)

NEAR_DUPLICATE = ShingleSimilarity(words=5, percent=80)

# Scan the posting lists in full once that reads at most this many entries per indexed document.
ENTRIES_PER_DOCUMENT = 16
BITMAP_WORDS = 8
DOCUMENTS_PER_TASK = 100_000
# Signatures produce more shuffle data than their texts, so count them in batches of bands.
MAX_BAND_BATCHES = 3
SETS_PER_TURN = 20_000


class SimilarPairs(NamedTuple):
    """The full join result, with exact duplicates grouped rather than expanded into pairs.

    Attributes:
        links: Matching pairs of representatives (``left_id`` < ``right_id``), with the shingle
            counts ``n_shared`` and ``n_union``.
        members: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same text.
    """

    links: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, their match count including exact duplicates."""
        sizes = materialize(self.members.groupBy("class_id").count())
        symmetric_edges = (
            "stack(2, left_id, right_id, right_id, left_id) AS (class_id, other)"
        )
        near_counts = join_lookup(
            self.links.selectExpr(symmetric_edges),
            sizes.toDF("other", "count"),
            ["other"],
        )
        exact_counts = sizes.where("count > 1").selectExpr(
            "class_id", "count - 1 AS count"
        )
        by_class = exact_counts.unionByName(near_counts.drop("other")).groupBy(
            "class_id"
        )
        totals = materialize(by_class.agg(F.sum("count").alias("n_links")))
        with_counts = join_lookup(self.members, totals, ["class_id"])
        return with_counts.select(
            *self.members.columns, F.zeroifnull("n_links").alias("n_links")
        )


def find_similar_pairs(
    docs: DataFrame, similarity: ShingleSimilarity = NEAR_DUPLICATE
) -> SimilarPairs:
    """Find all similar pairs of distinct texts. For groups only, use :func:`find_similar_groups`."""
    index = _SegmentIndex(docs, similarity)
    candidates = index.meet(
        index.probes.withColumnsRenamed(
            {"doc_id": "left_id", "n_shingles": "left_size"}
        ),
        index.postings.withColumnsRenamed(
            {"doc_id": "right_id", "n_shingles": "right_size"}
        ),
    )
    links = index.verify(candidates.where("left_id < right_id"))
    return SimilarPairs(links, index.members.select("doc_id", "n_shingles", "class_id"))


def find_similar_groups(
    docs: DataFrame, similarity: ShingleSimilarity = NEAR_DUPLICATE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. Rows with a null id
    are returned individually, with a null component.
    """
    index = _SegmentIndex(docs, similarity)
    null_id_rows = index.rows.where("doc_id IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id"
    )
    return (
        _find_components(index)
        .select("doc_id", "n_shingles", "component_id")
        .union(null_id_rows)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each group, plus all rows with a null id."""
    with temporary_tables(docs.sparkSession) as store:
        members = _find_components(_SegmentIndex(docs, similarity, store))
        duplicates = members.where("component_id < doc_id OR n_rows > 1")
        duplicates = checkpoint(duplicates.select("doc_id", "digest", "component_id"))
    duplicated_roots = duplicates.where("component_id = doc_id").select(
        "doc_id", "digest"
    )

    rows = pack_rows(docs, "doc_id", text_digest().alias("digest"))
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    return unpack_rows(
        unique_rows.unionByName(_select_unique_documents(rows, duplicated_roots))
    )


class _SegmentIndex:
    """Inverted index over the segments of texts that may have a match.

    Attributes:
        rows: ``doc_id``, ``digest`` and ``n_shingles`` of every input row.
        members: The same columns per document, plus ``n_rows`` and the representative ``class_id``.
        postings: The documents containing each subset ``signature``.
        neighbours: For each ``signature``, every ``neighbour`` that is one deletion away.
        probes: Each document's index lookups: the ``signature`` itself if ``unit`` is 1, or all of
            its neighbours if ``unit`` is 2.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: ShingleSimilarity,
        store: Materializer = materialize,
    ):
        self._similarity, self.store = similarity, store
        texts = ensure_min_partitions(docs.select("doc_id", "text")).select(
            F.col("doc_id").cast("long"),
            text_digest().alias("digest"),
            text_or_empty().cast("binary").alias("text"),
        )
        with temporary_tables(docs.sparkSession) as store_temp:
            sketches = store_temp(
                map_rows(texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
            )
            self.rows = store(
                sketches.where("own_band").select("doc_id", "digest", "n_shingles")
            )
            self.members = store(_group_exact_duplicates(self.rows))
            candidate_docs = _find_candidate_documents(
                sketches, self.members, store_temp
            )
        self._texts = store(
            _select_unique_documents(texts, candidate_docs).select("doc_id", "text")
        )
        partitions = map_rows(
            ensure_min_partitions(self._texts),
            partial(_compute_segments, similarity),
            _SEGMENTS_SCHEMA,
        )
        self._segments = segments = store(
            partitions.selectExpr(
                "* EXCEPT (signature, subset)", "inline(arrays_zip(signature, subset))"
            )
        )
        posting_counts = store(
            segments.groupBy("signature").agg(F.count("*").alias("length"))
        )
        self.neighbours = _find_deletion_neighbours(segments, posting_counts, store)
        self.postings, self.probes = _build_postings_and_probes(
            segments, posting_counts, self.neighbours, store
        )

    def meet(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join probes (``left_id``) with postings (``right_id``) to generate candidate pairs.

        Texts from the same template share long posting lists even when below the threshold. The
        Hamming distance between two parity bitmaps is a lower bound on the number of differing
        shingles, so the join itself filters out such pairs (Sandes et al., 2020).
        """
        near_probes = probes.where("unit = 2").join(self.neighbours, "signature")
        near_probes = near_probes.withColumn("signature", F.col("neighbour")).select(
            probes.columns
        )
        bitmaps = broadcast_if_small(checkpoint(_build_parity_bitmaps(self._segments)))
        left = probes.where("unit = 1").union(near_probes)
        left = self.store(left.join(bitmaps.toDF("left_id", "left_bits"), "left_id"))
        right = postings.join(left.select("signature").distinct(), "signature", "semi")
        right = self.store(
            right.join(bitmaps.toDF("right_id", "right_bits"), "right_id")
        )

        bit_counts = (
            f"bit_count(left_bits[{n}] ^ right_bits[{n}])" for n in range(BITMAP_WORDS)
        )
        percent = self._similarity.percent
        return left.join(right, "signature").where(
            f"{100 + percent} * ({' + '.join(bit_counts)}) <= {100 - percent} * (left_size + right_size)"
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, given both ids and set sizes."""
        size_filter = (
            "100 * least(left_size, right_size) >= "
            f"{self._similarity.percent} * greatest(left_size, right_size)"
        )
        pairs = candidates.where(size_filter).select("left_id", "right_id").distinct()
        for side in ("left", "right"):
            pairs = pairs.join(
                self._texts.toDF(f"{side}_id", f"{side}_text"), f"{side}_id"
            )
        return map_rows(
            pairs.select("right_id", "right_text", "left_id", "left_text"),
            partial(_verify_candidate_pairs, self._similarity),
            "left_id BIGINT, right_id BIGINT, n_shared BIGINT, n_union BIGINT",
        )


def _group_exact_duplicates(rows: DataFrame) -> DataFrame:
    by_id = rows.where("doc_id IS NOT NULL").groupBy("doc_id")
    docs = by_id.agg(
        F.expr("min(struct(digest, n_shingles)) AS text"), F.expr("count(*) n_rows")
    )
    docs = docs.select("doc_id", "text.*", "n_rows")
    duplicate_groups = (
        docs.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    members = docs.join(
        broadcast_if_small(checkpoint(duplicate_groups)), "digest", "left"
    )
    return members.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_candidate_documents(
    sketches: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``doc_id`` and ``digest`` of the representatives left after unique-subset pruning."""
    duplicate_ids = broadcast_if_small(
        members.where("class_id < doc_id").select("doc_id")
    )
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").join(
        duplicate_ids, "doc_id", "anti"
    )
    id_batches = (
        store(_find_unpruned_ids(eligible.where(F.col("band").isin(bands))))
        for bands in _batch_bands(sketches)
    )
    # Subset counts cannot safely prune an id that may have several different texts.
    ids = reduce(
        lambda a, b: a.union(b),
        id_batches,
        members.where("n_rows > 1").select("doc_id"),
    )
    representatives = members.where("class_id = doc_id AND n_shingles > 0")
    return checkpoint(
        representatives.join(ids, "doc_id", "semi").select("doc_id", "digest")
    )


def _batch_bands(sketches: DataFrame) -> list[list[int]]:
    """Split the bands into batches of similar volume. Bands are few and share no signatures."""
    band_stats = (
        sketches.groupBy("band").agg(F.sum("allowance"), F.count("*")).collect()
    )
    n_batches = min(
        MAX_BAND_BATCHES,
        sum(n_sets for _, _, n_sets in band_stats) // SETS_PER_TURN + 1,
    )
    batches: list[dict[int, int]] = [{} for _ in range(n_batches)]
    for band, volume, _ in sorted(band_stats, key=lambda row: row[1], reverse=True):
        min(batches, key=lambda batch: sum(batch.values()))[band] = volume
    return [list(batch) for batch in batches if batch]


def _find_unpruned_ids(sketches: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each set with too few unique subsets to be pruned."""
    unique_counts = (
        sketches.selectExpr("doc_id", "band", "explode(signatures) AS signature")
        .groupBy("signature")
        .agg(
            F.expr("count(*) owners"),
            F.expr("max(doc_id) doc_id"),
            F.expr("max(band) band"),
        )
        .where("owners = 1")
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("unshared"))
    )
    unpruned = sketches.join(unique_counts, ["doc_id", "band"], "left").where(
        "zeroifnull(unshared) <= allowance"
    )
    return unpruned.select("doc_id")


def _select_unique_documents(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    matched = rows.join(broadcast_if_small(wanted), ["doc_id", "digest"], "semi")
    return matched.dropDuplicates(["doc_id"])


def _build_postings_and_probes(
    segments: DataFrame,
    posting_counts: DataFrame,
    neighbours: DataFrame,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the postings reachable from other documents and each document's cheapest probes."""
    near_costs = neighbours.groupBy("signature").agg(
        F.sum("neighbour_length").alias("near_cost")
    )
    costs = posting_counts.join(near_costs, "signature", "left").selectExpr(
        "signature", "length - 1 AS equal_cost", "zeroifnull(near_cost) AS near_cost"
    )
    costs = store(costs.where("equal_cost + near_cost > 0"))

    # A segment's second probe requires its first, so average their costs if the second is cheaper.
    probe_options = (
        segments.drop("subset")
        .join(costs, "signature", "left")
        .fillna(0, ["equal_cost", "near_cost"])
        .selectExpr(
            "*",
            """stack(2, 1, least(2 * equal_cost, equal_cost + near_cost),
                        2, greatest(2 * near_cost, equal_cost + near_cost)) AS (unit, price)""",
        )
    )
    window = "PARTITION BY doc_id, band"
    probe_options = probe_options.selectExpr(
        "* EXCEPT (band, allowance, price)",
        f"row_number() OVER ({window} ORDER BY price, signature, unit) <= allowance + 1 AS spent",
        f"ceil(avg(equal_cost) OVER ({window})) AS popularity",
    )
    probe_options = store(
        probe_options.where("near_cost > 0 OR unit = 1 AND equal_cost > 0")
    )
    postings = probe_options.where("unit = 1").select(
        "signature", "doc_id", "n_shingles"
    )
    probes = probe_options.where("spent AND IF(unit = 1, equal_cost, near_cost) > 0")
    return postings, probes.select(*postings.columns, "unit", "popularity")


def _find_deletion_neighbours(
    segments: DataFrame, posting_counts: DataFrame, store: Materializer
) -> DataFrame:
    """Return subset pairs that differ by one shingle, in both directions, with posting counts."""
    subsets = segments.groupBy("signature", "subset").agg(
        F.count("*").alias("longer_length")
    )
    deletions = subsets.selectExpr("*", "explode(subset) AS shingle").selectExpr(
        "signature AS longer", "longer_length", "signature ^ shingle AS signature"
    )
    return store(deletions.join(posting_counts, "signature")).selectExpr(
        """stack(2, longer, signature, length, signature, longer, longer_length)
           AS (signature, neighbour, neighbour_length)"""
    )


def _build_parity_bitmaps(segments: DataFrame) -> DataFrame:
    """Build a bitmap for each document by toggling one bit per shingle."""
    word = f"pmod(shiftright(shingle, 6), {BITMAP_WORDS})"
    bit = "shiftleft(1L, INT(shingle & 63))"
    words = (
        F.expr(f"bit_xor(IF({word} = {n}, {bit}, 0L))") for n in range(BITMAP_WORDS)
    )
    # Only a set's own band satisfies band >= n_shingles, so each shingle is counted once.
    shingles = segments.where("band >= n_shingles").selectExpr(
        "doc_id", "explode(subset) shingle"
    )
    return shingles.groupBy("doc_id").agg(F.array(*words).alias("bits"))


def _find_components(index: _SegmentIndex) -> DataFrame:
    """Assign each member a ``component_id`` without comparing all pairs within a group.

    Each probe is first compared with a single pivot from its posting list. This merges a large
    group in a few iterations, after which its own posting lists can be skipped. Once few entries
    remain or pivots stop making progress, the remaining probes are compared with all postings
    outside their component. Matches are found from both sides, so only the lower-weight component
    needs to probe.
    """
    doc_weights = index.probes.groupBy("doc_id", "n_shingles").agg(
        F.max("popularity").alias("own")
    )
    nodes = checkpoint(
        doc_weights.selectExpr("*", "own AS weight", "doc_id AS component_id")
    )
    n_docs = nodes.count()
    prev_n_entries = float("inf")
    n_partitions = n_docs // DOCUMENTS_PER_TASK + 1
    nodes = nodes.coalesce(n_partitions)
    for iteration in count():
        postings, pending = _find_pending_probes(index, nodes, iteration)
        n_entries = pending.agg(F.sum("length")).first()[0]
        if not n_entries:
            break
        if (
            n_entries <= ENTRIES_PER_DOCUMENT * n_docs
            or n_entries > 0.9 * prev_n_entries
        ):
            candidates = index.meet(
                pending.drop("right_id", "right_size", "right_standing"), postings
            )
            nodes = _merge_components(
                nodes,
                index.verify(candidates.where("left_standing < right_standing")),
                n_partitions,
            )
            break
        nodes = _merge_components(nodes, index.verify(pending), n_partitions)
        prev_n_entries = n_entries

    labels = nodes.where("component_id < doc_id").selectExpr(
        "doc_id AS class_id", "component_id"
    )
    members = index.members.join(broadcast_if_small(labels), "class_id", "left")
    return members.withColumn("component_id", F.coalesce("component_id", "class_id"))


def _find_pending_probes(
    index: _SegmentIndex, nodes: DataFrame, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Return the postings with their components, and the probes that hit a higher-weight component.

    Each posting list's pivot comes from its highest-weight component. Initially this is the
    document with the most common subsets, which is near the centre of its group; later iterations
    pick a random member.
    """
    ranks = broadcast_if_small(nodes).selectExpr(
        "doc_id", "n_shingles", "struct(weight, component_id) AS standing"
    )
    postings = index.postings.selectExpr("signature", "doc_id AS right_id").join(
        ranks.toDF("right_id", "right_size", "right_standing"), "right_id"
    )
    probes = index.probes.selectExpr("signature", "unit", "doc_id AS left_id").join(
        ranks.toDF("left_id", "left_size", "left_standing"), "left_id"
    )
    pivot = f"struct(right_standing, hash(signature, right_id, {iteration}) draw, right_id, right_size)"
    # The join below implies this filter, but making it explicit lets both branches reuse a shuffle.
    posting_lists = postings.where("signature IS NOT NULL").groupBy("signature")
    exact_pivots = posting_lists.agg(
        F.lit(1).alias("unit"),
        F.count("*").alias("length"),
        F.max(F.expr(pivot)).alias("pivot"),
    )
    near_pivots = (
        index.neighbours.join(
            exact_pivots.withColumnRenamed("signature", "neighbour"), "neighbour"
        )
        .groupBy("signature")
        .agg(F.lit(2), F.sum("length"), F.max("pivot"))
    )
    pivots = (
        exact_pivots.where("length > 1")
        .union(near_pivots)
        .select("signature", "unit", "length", "pivot.*")
    )
    pivot_pairs = probes.join(index.store(pivots.drop("draw")), ["signature", "unit"])
    return postings, index.store(pivot_pairs.where("left_standing < right_standing"))


def _merge_components(
    nodes: DataFrame, links: DataFrame, n_partitions: int
) -> DataFrame:
    """Merge components connected by ``links``, weighting each by the sum of its member weights."""
    labels = broadcast_if_small(nodes.select("doc_id", "component_id"))
    for side in ("left", "right"):
        links = links.join(labels.toDF(f"{side}_id", f"{side}_component"), f"{side}_id")
    roots = find_connected_components(
        links.select("left_component", "right_component"), n_partitions
    )
    merged = (
        nodes.join(broadcast_if_small(roots), F.expr("component_id = node"), "left")
        .withColumn("component_id", F.coalesce("root", "component_id"))
        .drop("node", "root", "weight")
    )
    weights = merged.groupBy("component_id").agg(F.sum("own").alias("weight"))
    weights = broadcast_if_small(checkpoint(weights.coalesce(n_partitions)))
    return checkpoint(merged.join(weights, "component_id"))


_SKETCH_SCHEMA = """doc_id BIGINT, digest BINARY, n_shingles BIGINT, own_band BOOLEAN, band BIGINT,
    allowance BIGINT, signatures ARRAY<BIGINT>"""
_SEGMENTS_SCHEMA = """doc_id BIGINT, n_shingles BIGINT, band BIGINT, allowance BIGINT,
    signature ARRAY<BIGINT>, subset ARRAY<ARRAY<BIGINT>>"""


def _compute_sketches(
    similarity: ShingleSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the signatures of the non-empty subsets for each text and band."""
    for doc_id, digest, text in rows:
        hashes = similarity.hashes(text)
        for i, part in enumerate(similarity.partitions(hashes)):
            non_empty = part.signatures[part.offsets[1:] > part.offsets[:-1]]
            yield doc_id, digest, len(
                hashes
            ), i == 0, part.band, part.allowance, non_empty


def _compute_segments(
    similarity: ShingleSimilarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield all subsets and their signatures for each text and band."""
    for doc_id, text in rows:
        hashes = similarity.hashes(text)
        values = hashes.view(np.int64).tolist()
        for part in similarity.partitions(hashes):
            subsets = [
                values[start:end] for start, end in pairwise(part.offsets.tolist())
            ]
            yield doc_id, len(
                hashes
            ), part.band, part.allowance, part.signatures, subsets


def _verify_candidate_pairs(
    similarity: ShingleSimilarity, pairs: Iterator[tuple]
) -> Iterator[tuple]:
    for (right_id, right_text), group in groupby(pairs, key=lambda pair: pair[:2]):
        right = similarity.shingles(right_text)
        for _, _, left_id, left_text in group:
            left = similarity.shingles(left_text)
            n_shared = len(left & right)
            n_union = len(left) + len(right) - n_shared
            if 100 * n_shared >= similarity.percent * n_union:
                yield left_id, right_id, n_shared, n_union
