"""Test row shuffling and batch assignment."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.operators import ordering
from clickloom.plans.schedules import write_shuffled
from clickloom.queries import ordering as queries
from clickloom.sources.tables import read_table
from tests import plain_model as model
from tests.helpers import to_multiset, read_table_rows


def test_shuffle_randomly_permutes_each_split(spark, sample_dir):
    shuffled_pdf = (
        queries.shuffle_rows(spark, sample_dir).toPandas().sort_values("example_id")
    )
    rows = read_table_rows(sample_dir, "click_log")
    assert to_multiset(shuffled_pdf.values[:, :2]) == to_multiset(
        (row["example_id"], row["split"]) for row in rows
    )
    for _, split_pdf in shuffled_pdf.groupby("split"):
        positions = split_pdf["shuffle_position"].to_numpy()
        assert sorted(positions) == list(range(len(split_pdf)))
        assert abs(np.corrcoef(positions, range(len(split_pdf)))[0, 1]) < 5 / np.sqrt(
            len(split_pdf)
        )
        assert np.mean(abs(np.diff(positions)) == 1) < 0.03


def test_shards_preserve_rows_and_order_depends_only_on_seed(spark, awkward_dir, out):
    log_df = read_table(spark, awkward_dir, "click_log")
    written_df = write_shuffled(log_df, "example_id", out, shards=5)
    assert to_multiset(written_df.select(*log_df.columns)) == to_multiset(log_df)
    shard_paths = sorted(Path(out).glob("*/rows/split=train/shard=*/*.parquet"))
    stored_positions = np.concatenate(
        [pq.ParquetFile(path).read()["shuffle_position"] for path in shard_paths]
    )
    assert len(shard_paths) == 5
    assert list(stored_positions) == list(range(len(stored_positions)))

    def collect_positions(shuffled_df):
        return to_multiset(shuffled_df.select("example_id", "shuffle_position"))

    repartitioned_df = log_df.repartition(16)
    assert collect_positions(
        ordering.shuffle_rows(repartitioned_df, "example_id", ["split"])
    ) == collect_positions(written_df)
    assert collect_positions(
        ordering.shuffle_rows(log_df, "example_id", ["split"], 7)
    ) != collect_positions(written_df)


@pytest.mark.parametrize(
    "key", ["9223372036854775807 - id * id", "format_string('k%05d', id)"]
)
def test_eval_batches_stop_at_step_limit(spark, key):
    examples_df = spark.range(0, 5000, 1, 7).selectExpr(f"{key} AS key")
    expected_keys = sorted(row.key for row in examples_df.collect())[:6]
    assert to_multiset(
        ordering.assign_eval_batches(examples_df, "key", batch_size=3, steps=2)
    ) == to_multiset(
        (value, position // 3, position % 3)
        for position, value in enumerate(expected_keys)
    )


@pytest.mark.parametrize(
    ("count", "epochs"), [(1, None), (7, None), (7, 2), (2500, None), (90_000, None)]
)
def test_train_batches_span_consecutive_epochs(spark, count, epochs):
    schedule_pdf = ordering.assign_train_batches(
        spark.range(count), "id", 60, 100, epochs
    ).toPandas()
    positions = np.arange(min(6000, count * (epochs or 6000)))
    assert to_multiset(schedule_pdf[["epoch", "batch"]].values) == to_multiset(
        zip(positions // count, positions // 60)
    )
    assert not schedule_pdf.duplicated(["epoch", "id"]).any()
    if count == 2500:
        batches_pdf = schedule_pdf.pivot(index="id", columns="epoch", values="batch")
        correlations = np.corrcoef([batches_pdf.index, batches_pdf[0], batches_pdf[1]])
        assert abs(correlations - np.eye(3)).max() < 0.1


def test_full_schedule_visit_counts_and_batch_ranges(spark, sample_dir):
    visits_pdf = queries.assign_train_batches(spark, sample_dir).toPandas()
    example_ids = [
        row["example_id"]
        for row in model.split(read_table_rows(sample_dir, "click_log"), "train")
    ]
    count = len(example_ids)
    assert sorted(visits_pdf["example_id"]) == sorted(example_ids)
    assert visits_pdf["visits"].sum() == 3_000_000
    assert set(visits_pdf["visits"]) == {3_000_000 // count, 3_000_000 // count + 1}
    assert sorted(visits_pdf["first_batch"]) == list(np.arange(count) // 3000)
    assert (
        visits_pdf["last_batch"] >= (visits_pdf["visits"] - 1) * count // 3000
    ).all()
    assert (
        visits_pdf["last_batch"] <= (visits_pdf["visits"] * count - 1) // 3000
    ).all()


def test_unscheduled_examples_are_reported_with_zero_visits(spark, awkward_dir):
    visits_df = queries.assign_train_batches(spark, awkward_dir, batch_size=5, steps=1)
    count = len(model.split(read_table_rows(awkward_dir, "click_log"), "train"))
    assert to_multiset(visits_df.drop("example_id")) == {
        (1, 0, 0): 5,
        (0, None, None): count - 5,
    }


def test_single_epoch_schedules_each_example_once(spark, awkward_dir):
    train_rows = model.split(read_table_rows(awkward_dir, "click_log"), "train")
    schedule_df = queries.assign_batches(spark, awkward_dir)
    assert to_multiset(schedule_df) == to_multiset(
        (0, 0, row["example_id"]) for row in train_rows
    )


def test_epochs_are_batched_up_to_optional_step_limit(spark, awkward_dir):
    count = len(model.split(read_table_rows(awkward_dir, "click_log"), "train"))
    assignments = [(position // count, position // 7) for position in range(2 * count)]
    for steps, expected in ((None, assignments), (3, assignments[:21])):
        schedule_df = queries.assign_batches(
            spark, awkward_dir, epochs=2, batch_size=7, steps=steps
        )
        assert to_multiset(schedule_df.select("epoch", "batch")) == to_multiset(
            expected
        )
