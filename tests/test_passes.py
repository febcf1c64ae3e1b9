"""Test a training pass's memory usage and the size of the results collected to the driver."""

import numpy as np
import pyarrow as pa

from clickloom.functions.logistic import accumulate_loss_sums
from clickloom.operators.passes import TrainingBlocks, to_examples


def make_unique_slot_rows(spark, num_rows, num_partitions):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "0L AS model",
        "array(0, INT(id + 1)) AS coordinates",
        "3L AS examples",
        "id % 3 positives",
    )


def test_wide_model_collects_one_compact_aggregate_per_pass(spark, monkeypatch):
    patterns_df = make_unique_slot_rows(spark, 100_000, 8)
    coordinates = np.arange(100_001)
    weights = np.random.default_rng(0).normal(size=len(coordinates))
    collected_sizes = []
    original_collect = type(patterns_df).collect

    def collect_and_record_sizes(df):
        rows = original_collect(df)
        collected_sizes.extend(
            len(value) for row in rows for value in row if not isinstance(value, int)
        )
        return rows

    monkeypatch.setattr(type(patterns_df), "collect", collect_and_record_sizes)
    with TrainingBlocks(patterns_df, {0: coordinates}) as blocks:
        loss_sums = blocks.sum_losses({0: weights})[0]
    assert sum(collected_sizes) < weights.nbytes + 100
    expected = accumulate_loss_sums(
        to_examples(patterns_df.toArrow(), coordinates), weights
    )
    np.testing.assert_allclose(loss_sums, expected, rtol=1e-7)
    np.testing.assert_allclose(loss_sums[0], expected[0], rtol=1e-12)


def test_task_input_batch_size_is_bounded(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with TrainingBlocks(
        make_unique_slot_rows(spark, 20_000, 1), {0: np.arange(20_001)}
    ) as blocks:
        batch_sizes = blocks._blocks.mapInArrow(
            get_batch_sizes, "size BIGINT"
        ).collect()
    assert max(size for (size,) in batch_sizes) < 100 * 50
