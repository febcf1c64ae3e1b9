"""Tests for reading published shards without buffering their records in memory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from clickloom.plans import preprocess


def test_reader_yields_records_incrementally_and_fails_on_corrupt_shard(
    spark, out, monkeypatch
):
    df = spark.range(0, 150_000, 1, 1).selectExpr("id", "'train' AS split")
    (shard_path,) = Path(preprocess.export_examples(df, ["id"], out)).glob("*.gz")
    # Simulate corruption by truncating the gzip trailer.
    shard_path.write_bytes(shard_path.read_bytes()[:-4])
    with pytest.raises(PySparkException, match="bad_gzip"):
        preprocess.read_exported_examples(spark, out).count()

    monkeypatch.setattr(preprocess, "require_accepted", lambda records_df: records_df)
    status_counts = dict(
        preprocess.read_exported_examples(spark, out)
        .groupBy("status")
        .count()
        .collect()
    )
    assert status_counts["bad_gzip"] == 1
    assert status_counts.get("ok", 0) > 75_000
