"""Test that sharding produces balanced shards, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries, sharding
from tests.helpers import to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_conflicting_columns,
)

LINKS_SCHEMA = "doc_id BIGINT, neighbour_id BIGINT"


def assert_balanced_shards(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_sample_corpus_duplicates_are_colocated(spark, sample_dir, sample_texts):
    rows = collect_by_id(queries.shard_documents(spark, sample_dir))
    assert_balanced_shards(rows.values(), 24)
    shards_by_text = defaultdict(set)
    for doc_id, text in sample_texts.items():
        assert rows[doc_id][1:4] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
        )
        shards_by_text[text].add(rows[doc_id].shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_finds_communities_without_spare_shard_capacity(spark):
    rng = random.Random(0)
    links = [(n, rng.randrange(n % 3, 240, 3)) for n in range(240) for _ in range(8)]
    nodes = spark.range(240).toDF("doc_id")
    rows = collect_by_id(
        sharding.assign_shards(nodes, spark.createDataFrame(links, LINKS_SCHEMA), 3, 16)
    )
    assert_balanced_shards(rows.values(), 3)
    # With random assignment, two thirds of the links would cross shards.
    assert sum(rows[a].shard != rows[b].shard for a, b in links) < 0.25 * len(links)


def test_handles_oversized_group_and_edge_case_rows(spark, at_scale):
    rows = [(n, "hot" if n % 3 == 0 else f"pair{n // 3}", "s") for n in range(150)]
    rows += [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "hot", "s"), (None, "hot", "s"), (3, "hot", "s"), (4, "other", "s")]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "shard", "degree"
    )
    links = sharding.link_within_groups(docs, "text")
    first, second = (
        sharding.assign_shards(docs.repartition(n), links, 6, max_steps=2).collect()
        for n in (1, 5)
    )
    assert Counter(first) == Counter(second)
    assert Counter(row[:3] for row in first) == Counter(rows)
    assert_balanced_shards(first, 6)
    assert max(Counter(row.shard for row in first if row.text == "hot").values()) >= 15


def test_writes_documents_in_slot_order(spark, out):
    docs = documents(spark, ["a", "b", None])
    invalid_links = spark.createDataFrame([(0, 9), (1, 1), (None, 2)], LINKS_SCHEMA)
    assignment = sharding.assign_shards(docs.select("doc_id"), invalid_links, 5)
    sharding.write_shards(docs, assignment, out)
    written_rows = spark.read.parquet(out).collect()
    assert_balanced_shards(written_rows, 5)
    assert sorted(row[:3] for row in written_rows) == sorted(docs.collect())


def test_empty_table(spark):
    docs = documents(spark, [])
    assert sharding.assign_shards(
        docs, sharding.link_within_groups(docs, "text"), 3
    ).isEmpty()


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda p: tuple(p[:2])), st.integers(1, 50)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(requested_moves, free_capacity):
    quotas, remaining_capacity = sharding.compute_move_quotas(
        requested_moves, free_capacity
    )
    assert all(0 <= quotas[pair] <= requested_moves[pair] for pair in requested_moves)
    for shard in range(4):
        net_inflow = sum(
            n * ((dst == shard) - (src == shard)) for (src, dst), n in quotas.items()
        )
        assert free_capacity[shard] - net_inflow == remaining_capacity[shard] >= 0


def test_rows_with_null_or_duplicate_ids_are_written_exactly_once(spark, out):
    rows = [
        (None, "no id"),
        (None, None),
        (1, "one"),
        (1, "other"),
        (2, ""),
        *[(3, "copy")] * 4,
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, key STRING")
    links = spark.createDataFrame([], LINKS_SCHEMA)
    assignment = sharding.assign_shards(docs.select("doc_id"), links, 3)
    sharding.write_shards(docs, assignment, out)
    written_df = spark.read.parquet(out)
    assert to_multiset(written_df.select("doc_id", "key")) == to_multiset(rows)
    assert to_multiset(written_df.select(assignment.columns)) == to_multiset(assignment)
