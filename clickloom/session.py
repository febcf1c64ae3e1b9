"""SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # End-to-end jobs exceed the default codegen cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use RocksDB because the streaming token count state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "clickloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((DEFAULTS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
