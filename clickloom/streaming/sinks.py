"""Exactly-once Parquet sinks for ``foreachBatch`` and helpers for starting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.sql import quote_identifier, aliased_columns
from clickloom.sources import files, versions

_SPARK_CONF_LOCK = threading.Lock()


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the output directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` with each micro-batch and its batch ID."""
    return start(df.writeStream.foreachBatch(batch_fn), output_dir, interval)


@dataclass(frozen=True)
class StreamTable:
    """A table that publishes one version per micro-batch, making batch replays idempotent.

    Without ``keys``, rows are appended. With keys, they are upserted using merge-on-read: a batch
    writes only its own rows, and reads keep the latest value of each column unless ``merges``
    defines an aggregate expression for it.

    To limit read amplification, keyed tables use size-tiered compaction: a batch that follows
    ``batches_per_snapshot`` parts of the same tier compacts them with its own rows into a larger
    part. Each row is rewritten at most once per tier, a logarithmic number of times in total, and
    a batch reads only the parts it compacts.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    merges: Mapping[str, str] = field(default_factory=dict)
    batches_per_snapshot: int = 24

    def add(self, df: DataFrame, output_dir: str, batch_id: int) -> bool:
        """Publish a batch with at most one row per key. Return False if already published."""
        spark = df.sparkSession
        root = self._batch_root(output_dir, batch_id)
        if versions.get_latest_version_path(spark, root):
            return False
        df = df.selectExpr(
            *map(quote_identifier, self._columns), f"{batch_id}L AS _batch"
        )
        if parts := self._parts(
            spark, output_dir, batch_id + 1 - self._span(batch_id), batch_id - 1
        ):
            df = self._merged(self._scan(spark, parts).unionByName(df))
        with versions.publish_version(spark, root, batch_id) as version_dir:
            df.write.parquet(f"{version_dir}/rows")
        return True

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batch_roots = files.find(spark, self._batch_root(output_dir, "[0-9]*"))
        latest_batch_id = max(
            (int(root.rpartition("-")[2]) for root in batch_roots), default=-1
        )
        parts = self._parts(spark, output_dir, 0, latest_batch_id)
        if not parts:
            return create_small_dataframe(spark, [], self.schema)
        df = self._scan(spark, parts)
        return (self._merged(df) if self.keys and len(parts) > 1 else df).select(
            *self._columns
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _batch_root(self, output_dir: str, batch_id: int | str) -> str:
        return f"{output_dir}/{self.name}/batch-{batch_id}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, ending at ``batch_id``, covered by that batch's part."""
        span, base = 1, self.batches_per_snapshot + 1
        while self.keys and base > 1 and (batch_id + 1) % (span * base) == 0:
            span *= base
        return span

    def _parts(
        self, spark: SparkSession, output_dir: str, first_id: int, last_id: int
    ) -> list[str]:
        """Return the fewest parts that cover published batches ``first_id`` through ``last_id``."""
        parts = []
        while last_id >= first_id:
            version_dir = versions.get_latest_version_path(
                spark, self._batch_root(output_dir, last_id)
            )
            if version_dir:
                parts.append(f"{version_dir}/rows")
            last_id -= self._span(last_id) if version_dir else 1
        return parts

    def _scan(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return spark.read.schema(f"{self.schema}, _batch BIGINT").parquet(*parts)

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: self.merges.get(name, f"max_by({quote_identifier(name)}, _batch)")
            for name in self._columns
            if name not in self.keys
        }
        return df.groupBy(*self.keys).agg(
            *aliased_columns({**agg_exprs, "_batch": "max(_batch)"})
        )


def start_upserts(
    agg_df: DataFrame,
    table: StreamTable,
    output_dir: str,
    interval: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Start a streaming aggregation that upserts each micro-batch's updated rows into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_df, output_dir, batch_id):
            # Force evaluation: Spark only commits a replayed batch's state if it is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    # A query copies the session config on start; this key sets its number of state partitions.
    conf = agg_df.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    with _SPARK_CONF_LOCK:
        original_value = conf.get(conf_key)
        conf.set(conf_key, state_partitions)
        try:
            return start(writer, output_dir, interval)
        finally:
            conf.set(conf_key, original_value)
