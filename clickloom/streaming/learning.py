"""Online training of the deployed model on streaming examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.numeric import bucket_index
from clickloom.functions.sql import quote_identifier
from clickloom.operators.patterns import count_patterns
from clickloom.operators.scoring import Model
from clickloom.operators.training import update_weights
from clickloom.sources import files, versions
from clickloom.streaming.sinks import start_foreach_batch
from clickloom.workspace import checkpoint

ONLINE_WEIGHTS_SCHEMA = "feature STRING, slot BIGINT, weight DOUBLE, evidence DOUBLE"

# Prior precision of each deployed weight, equivalent to a standard error of 0.5.
DEFAULT_PRIOR_PRECISION = 4.0


def start_online_training(
    df: DataFrame,
    deployed_model: Model,
    output_dir: str,
    interval: str | None = None,
    prior_precision: float = DEFAULT_PRIOR_PRECISION,
) -> StreamingQuery:
    """Update the deployed weights on every micro-batch, keeping the vocabulary frozen.

    Updated weights are published under the batch id, so retries are idempotent. Each batch reads
    only its own directory and the previous batch's, regardless of how long the stream has run.
    """
    spec = deployed_model.spec

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = _batch_root(output_dir, batch_id)
        if versions.get_latest_version_path(batch_df.sparkSession, batch_dir):
            return
        patterns_df = checkpoint(
            count_patterns(deployed_model.transform.encode(batch_df), spec)
        )
        previous_weights_df = _load_weights_after_batch(
            batch_id - 1, deployed_model, output_dir
        )
        with versions.publish_version(
            batch_df.sparkSession, batch_dir, batch_id
        ) as version_dir:
            update_weights(
                previous_weights_df, patterns_df, spec, prior_precision
            ).write.parquet(f"{version_dir}/rows")

    return start_foreach_batch(
        df.select(*spec.fields()), train_on_batch, output_dir, interval
    )


def load_latest_weights(deployed_model: Model, output_dir: str) -> DataFrame:
    """Load the latest published weights, falling back to the deployed weights if there are none."""
    batch_dirs = files.find(
        deployed_model.weights.sparkSession, _batch_root(output_dir, "[0-9]*")
    )
    latest_batch_id = max(
        (int(batch_dir.rpartition("-")[2]) for batch_dir in batch_dirs), default=-1
    )
    return _load_weights_after_batch(latest_batch_id, deployed_model, output_dir)


def _load_weights_after_batch(
    batch_id: int, deployed_model: Model, output_dir: str
) -> DataFrame:
    spark = deployed_model.weights.sparkSession
    for candidate_id in range(batch_id, -1, -1):
        if version_dir := versions.get_latest_version_path(
            spark, _batch_root(output_dir, candidate_id)
        ):
            return spark.read.schema(ONLINE_WEIGHTS_SCHEMA).parquet(
                f"{version_dir}/rows"
            )
    return deployed_model.weights.selectExpr(
        "feature", "slot", "weight", "0D AS evidence"
    )


def _batch_root(output_dir: str, batch_id: int | str) -> str:
    return f"{output_dir}/weights/batch-{batch_id}"


def train_on_backlog(
    backlog_df: DataFrame,
    deployed_model: Model,
    output_dir: str,
    time_column: str = "delivered_at",
    num_batches: int = 3,
) -> DataFrame:
    """Train on rows accumulated since a model export, oldest first, and return the weights.

    The backlog is split once into batches of roughly equal size. Each batch is moved into the
    stream's input directory in turn and the query is resumed, so an interrupted run can be retried.
    """
    spark = backlog_df.sparkSession
    fields = deployed_model.spec.fields()
    backlog_root = f"{output_dir}/backlog"
    input_dir = f"{output_dir}/inbox"
    staging_dir = versions.get_latest_version_path(
        spark, backlog_root
    ) or _split_backlog(backlog_df, fields, time_column, num_batches, backlog_root)
    files.make_folder(spark, input_dir)
    reader = spark.readStream.schema(backlog_df.select(*fields).schema)
    stream_df = reader.parquet(input_dir, recursiveFileLookup=True)

    if files.find(spark, f"{input_dir}/*"):
        start_online_training(stream_df, deployed_model, output_dir).awaitTermination()
    for batch_dir in files.find(spark, f"{staging_dir}/rows/delivery=*"):
        files.move_into(spark, batch_dir, input_dir)
        start_online_training(stream_df, deployed_model, output_dir).awaitTermination()
    return load_latest_weights(deployed_model, output_dir)


def _split_backlog(
    df: DataFrame, fields: list[str], time_column: str, num_batches: int, root: str
) -> str:
    epoch_seconds_expr = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {quote_identifier(time_column)})"
    timestamped_df = df.selectExpr(
        *map(quote_identifier, fields), f"{epoch_seconds_expr} AS _time"
    )
    boundaries = timestamped_df.approxQuantile(
        "_time", [i / num_batches for i in range(1, num_batches)], 0.001
    )
    batch_expr = f"format_string('%05d', {bucket_index('_time', boundaries) if boundaries else 0}) AS delivery"
    with versions.publish_version(df.sparkSession, root) as version_dir:
        batched_df = timestamped_df.selectExpr(
            *map(quote_identifier, fields), batch_expr
        )
        batched_df.write.partitionBy("delivery").parquet(f"{version_dir}/rows")
    return version_dir
