"""Scalability tests for broadcast thresholds, skew handling and physical plan efficiency."""

import random
import re
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickloom import FeatureSpec
from clickloom.operators.conversions import expand_conversions
from clickloom.operators.lookup import BROADCAST_BYTES_KEY, FeatureLookup, join_lookup
from clickloom.operators.ranking import with_prefix_sums
from clickloom.operators.vocabulary import Transform
from clickloom.queries import evaluation, logs, vocabularies
from clickloom.sources.shard_writer import add_salt_column, write_examples
from clickloom.workspace import scratch_folder, get_shared_folder
from tests.helpers import to_multiset, get_physical_plan


def get_max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(size for _, size, _ in sizes_df.collect())


def test_prefix_sums_span_partitions_for_skewed_null_and_small_groups(
    spark, at_scale, configure
):
    configure({"spark.sql.shuffle.partitions": "13"})
    rng = random.Random(1)
    group_keys = ["hot"] * 9 + [None] * 4 + list("abcdefg")
    rows = [
        (rng.choice(group_keys), position, rng.randrange(5)) for position in range(2000)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), lambda r: r[0]
    ):
        total = 0
        for rank, row in enumerate(group_rows):
            expected.append((*row, rank, total))
            total += row[2]
    df = spark.createDataFrame(rows, "team STRING, place INT, amount INT")
    totals_df = with_prefix_sums(
        df, ["team"], [F.desc("place")], {"rank": "1", "total": "amount"}
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def test_large_lookup_join_avoids_broadcast_and_partition_skew(spark, at_scale):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(-1, 30_000).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS twice"
    )
    joined_df = join_lookup(df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < 10_000
    expected_df = df.selectExpr("*", "IF(key < 30000, key * 2, NULL)")
    assert to_multiset(joined_df.select("id", "key", "twice")) == to_multiset(
        expected_df
    )


def test_only_features_above_broadcast_threshold_are_shuffled(spark, configure):
    configure({BROADCAST_BYTES_KEY: "2000"})
    entries = [("small", "1", -1), ("unused", "1", -2)]
    entries += [
        (name, str(n), n * step)
        for name, step in (("a", 2), ("b", 3))
        for n in range(100)
    ]
    lookup_df = spark.createDataFrame(
        entries, "feature STRING, token STRING, number INT"
    )
    lookup = FeatureLookup(lookup_df, ["a", "small", "b", "empty"], "token", "number")
    feature_names = ["a", "small", "b", "empty"]
    actual_df = lookup.apply(
        spark.range(120), dict.fromkeys(feature_names, "CAST(id AS STRING)")
    )
    assert "SortMergeJoin" in get_physical_plan(actual_df)
    assert to_multiset(actual_df.select("id", *feature_names)) == to_multiset(
        (
            n,
            2 * n if n < 100 else None,
            -1 if n == 1 else None,
            3 * n if n < 100 else None,
            None,
        )
        for n in range(120)
    )


@pytest.fixture
def large_transform(spark, at_scale, monkeypatch):
    """Return a transform with two vocabularies that map tokens "0" to "999" to ids 0 to 999."""
    monkeypatch.setattr("clickloom.operators.lookup.HOT_KEYS", 10)
    vocabulary_df = spark.range(1000).selectExpr(
        "explode(array('a', 'b')) AS feature",
        "STRING(id) AS token",
        "id AS token_index",
    )
    return Transform(FeatureSpec(integers=[], categoricals=["a", "b"]), vocabulary_df)


def make_skewed_tokens(spark):
    """Return skewed input (``b`` is one-third hot token, one-third null) and its expected encoding."""
    token_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 2000 END"
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "id", "id % 1500 AS a", f"{token_expr} AS b"
    )
    return df, df.selectExpr("id", "IF(a < 1000, a, -1)", "IF(b < 1000, b, -1)")


def test_large_vocabulary_encoding_scans_once_and_avoids_skew(
    spark, large_transform, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df, expected_df = make_skewed_tokens(spark)
    encoded_df = large_transform.encode(df)
    plan = get_physical_plan(encoded_df)
    assert (plan.count("Range (0, 30000"), plan.count("SortMergeJoin")) == (1, 2)
    assert get_max_partition_size(encoded_df) < 6000
    assert to_multiset(encoded_df.select("id", "a_id", "b_id")) == to_multiset(
        expected_df
    )


def test_large_vocabulary_encoding_supports_streaming(spark, large_transform, out):
    df, expected_df = make_skewed_tokens(spark)
    df.write.parquet(f"{out}/in")
    stream_df = large_transform.encode(
        spark.readStream.schema(df.schema).parquet(f"{out}/in")
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{out}/rows", checkpointLocation=f"{out}/checkpoint"
    ).awaitTermination()
    assert to_multiset(
        spark.read.parquet(f"{out}/rows").select("id", "a_id", "b_id")
    ) == to_multiset(expected_df)


def test_large_conversion_count_is_expanded_across_partitions(spark):
    expanded_df = expand_conversions(
        spark.range(1).selectExpr("id + 400000 AS conversions")
    )
    assert get_max_partition_size(expanded_df) < 200_000


def test_small_conversion_counts_are_expanded_without_shuffle(spark):
    expanded_df = expand_conversions(spark.range(100).selectExpr("id AS conversions"))
    assert not re.search("Exchange|Union", get_physical_plan(expanded_df))


def test_salting_splits_only_large_groups_across_write_tasks(spark, at_scale, out):
    config_id_expr = "IF(id < 60, STRING(id % 3), 'hot') AS config_id"
    df = spark.range(100_000).selectExpr(
        "id", config_id_expr, "'train' AS split", "hash(id) AS draw"
    )
    salted_df = add_salt_column(df, ["config_id", "split"], "draw")
    options = {"partition_by": "config_id", "shuffle_by": "draw", "lane": "lane"}
    record_counts = [
        shard.records
        for shard in write_examples(salted_df, out, ["id"], **options).collect()
    ]
    assert sum(record_counts) == 100_000 and max(record_counts) < 40_000
    file_counts = {
        path.name: len(list(path.glob("*.gz")))
        for path in Path(out).glob("config_id=*")
    }
    assert file_counts == {
        "config_id=0": 1,
        "config_id=1": 1,
        "config_id=2": 1,
        "config_id=hot": 4,
    }


@pytest.mark.parametrize(
    "query", [logs.read_click_log, vocabularies.transform_dataset, evaluation.score_raw]
)
def test_row_level_queries_avoid_python_udfs_and_shuffles(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Exchange hash|Exchange Single|NestedLoop|Cartesian", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    encoded_df = vocabularies.transform_dataset(spark, sample_dir)
    encoded_df.collect()
    plan = get_physical_plan(encoded_df)
    assert "EqualTo(split,eval)" in plan
    assert "logged_at" not in plan
    assert "ReusedExchange" in plan


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dir and f"{checkpoint_dir}/run",
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_fake_session("yarn", "hdfs:///shared/")
    assert scratch_folder(cluster_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", None))
