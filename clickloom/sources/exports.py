"""Save and load model exports (bundles of weights, vocabularies and schemas) and training state.

A model directory contains ``export/<version>`` bundles, versioned by timestamp in epoch seconds,
and ``state/<version>`` checkpoints of unfinished training. Models can also be read from the
warehouse tables ``export_vocabulary`` and ``export_weights``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.scoring import Model
from clickloom.operators.training import WEIGHTS_SCHEMA
from clickloom.operators.vocabulary import Transform
from clickloom.sources import files, versions
from clickloom.sources.tables import read_table, get_table_path
from clickloom.sources.transforms import load_transform, save_transform, write_grouped
from clickloom.spec import DEFAULT_SPEC, FeatureSpec

EXPORTS_TO_KEEP = 5
RETIRED_MARKER = "_RETIRED"


def export_model(
    model: Model,
    model_dir: str,
    metrics: Mapping[str, object] | None = None,
    reports: Mapping[str, DataFrame] | None = None,
    keep: int = EXPORTS_TO_KEEP,
) -> str:
    """Atomically publish a new bundle and retire all but the latest ``keep`` exports.

    ``metrics`` is stored as JSON and each of the ``reports`` as Parquet. Returns the bundle path.
    """
    spark = model.weights.sparkSession
    export_root = f"{model_dir}/export"
    table_exports = _list_active_table_exports(spark, model_dir)
    latest_id = max(
        [
            *versions.list_published_versions(spark, export_root),
            *table_exports,
            model.export_id or 0,
        ]
    )
    with versions.publish_version(
        spark, export_root, max(int(time.time()), latest_id + 1)
    ) as bundle_dir:
        save_transform(model.transform, bundle_dir)
        write_grouped(model.weights, f"{bundle_dir}/weights", model.transform.by)
        files.write_text(
            spark, f"{bundle_dir}/weights_schema.json", model.weights.schema.json()
        )
        files.write_text(
            spark, f"{bundle_dir}/metrics.json", json.dumps(metrics or {}, indent=2)
        )
        for name, report_df in (reports or {}).items():
            report_df.write.parquet(f"{bundle_dir}/{name}")
    for _, export_dir in sorted(
        (table_exports | list_active_exports(spark, model_dir)).items()
    )[:-keep]:
        files.write_bytes(spark, f"{export_dir}/{RETIRED_MARKER}")
    return bundle_dir


def list_retired_exports(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the paths of exports that are no longer served. Deleting them is up to their owner."""
    markers = files.find(spark, f"{model_dir}/export/*/{RETIRED_MARKER}")
    return [f"{model_dir}/export/{marker.split('/')[-2]}" for marker in markers]


def list_active_exports(spark: SparkSession, model_dir: str) -> dict[int, str]:
    """Return the bundle path of each servable export, keyed by export ID, oldest first."""
    retired_dirs = set(list_retired_exports(spark, model_dir))
    bundles = versions.list_published_versions(spark, f"{model_dir}/export")
    return {
        export_id: export_dir
        for export_id, export_dir in bundles.items()
        if export_dir not in retired_dirs
    }


def _has_export_tables(spark: SparkSession, model_dir: str) -> bool:
    return files.exists(spark, get_table_path(model_dir, "export_weights"))


def _list_active_table_exports(spark: SparkSession, model_dir: str) -> dict[int, str]:
    """Map each servable export ID in the tables to the directory for its retirement marker."""
    export_ids = (
        get_latest_export_ids(spark, model_dir)
        if _has_export_tables(spark, model_dir)
        else []
    )
    retired_dirs = set(list_retired_exports(spark, model_dir))
    marker_dirs = {
        export_id: f"{model_dir}/export/table-{export_id}" for export_id in export_ids
    }
    return {
        export_id: marker_dir
        for export_id, marker_dir in marker_dirs.items()
        if marker_dir not in retired_dirs
    }


def load_model(
    spark: SparkSession, model_dir: str, export_id: int | None = None
) -> Model:
    """Load the given export (default: latest) from either a bundle or the export tables."""
    if _has_export_tables(spark, model_dir):
        bundles = versions.list_published_versions(spark, f"{model_dir}/export")
        if export_id is None:
            export_id = max(
                [*bundles, *get_latest_export_ids(spark, model_dir, 1)], default=None
            )
        elif export_id not in bundles | _list_active_table_exports(spark, model_dir):
            raise FileNotFoundError(f"{model_dir} does not keep the export {export_id}")
        if export_id not in bundles:
            return load_stored_models(spark, model_dir).only(export_id=export_id)
    export_id, bundle_dir = _find_bundle(spark, model_dir, export_id)
    schema = files.read_schema(spark, f"{bundle_dir}/weights_schema.json")
    weights_df = spark.read.schema(schema).parquet(f"{bundle_dir}/weights")
    return Model(load_transform(spark, bundle_dir), weights_df, export_id)


def load_metrics(
    spark: SparkSession, model_dir: str, export_id: int | None = None
) -> dict:
    """Load the metrics stored with the given bundle (default: latest)."""
    _, bundle_dir = _find_bundle(spark, model_dir, export_id)
    return json.loads(files.read_text(spark, f"{bundle_dir}/metrics.json"))


def load_report(
    spark: SparkSession, model_dir: str, name: str, export_id: int | None = None
) -> DataFrame:
    """Load a report table stored with the given bundle (default: latest)."""
    _, bundle_dir = _find_bundle(spark, model_dir, export_id)
    return spark.read.parquet(f"{bundle_dir}/{name}")


def _find_bundle(
    spark: SparkSession, model_dir: str, export_id: int | None
) -> tuple[int, str]:
    bundles = list_active_exports(spark, model_dir)
    if export_id is None:
        export_id = max(bundles, default=None)
    if export_id not in bundles:
        raise FileNotFoundError(
            f"{model_dir} keeps the exports {list(bundles)}, not {export_id}"
        )
    return export_id, bundles[export_id]


def get_latest_export_ids(
    spark: SparkSession, data_dir: str, count: int | None = None
) -> list[int]:
    """Return the IDs in the export tables, newest first, optionally limited to ``count``."""
    ids_df = read_table(spark, data_dir, "export_weights").select("export_id")
    if count is None:
        return sorted(
            (export_id for (export_id,) in ids_df.distinct().collect()), reverse=True
        )
    candidates_df = ids_df if count == 1 else ids_df.distinct()
    return [
        export_id
        for (export_id,) in candidates_df.orderBy(F.desc("export_id")).take(count)
    ]


def load_stored_models(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> Model:
    """Load all models from the export tables, grouped by ``export_id``."""
    vocabulary_df = read_table(spark, data_dir, "export_vocabulary")
    weights_df = read_table(spark, data_dir, "export_weights")
    return Model(Transform(spec, vocabulary_df, ("export_id",)), weights_df)


def save_training_state(spark: SparkSession, model_dir: str, weights: pa.Table) -> None:
    """Checkpoint the best weights so far. Their count equals the model's dimension."""
    buffer = pa.BufferOutputStream()
    pq.write_table(weights, buffer)
    with versions.publish_version(spark, _state_root(spark, model_dir)) as state_dir:
        files.write_bytes(
            spark, f"{state_dir}/weights.parquet", buffer.getvalue().to_pybytes()
        )


def load_training_state(spark: SparkSession, model_dir: str) -> DataFrame | None:
    """Load the latest weights checkpointed since the last export, or return ``None``."""
    state_dir = versions.get_latest_version_path(spark, _state_root(spark, model_dir))
    return state_dir and spark.read.schema(WEIGHTS_SCHEMA).parquet(
        f"{state_dir}/weights.parquet"
    )


def _state_root(spark: SparkSession, model_dir: str) -> str:
    """Return the state directory for the next export. Publishing that export makes it obsolete."""
    latest_id = max(
        versions.list_published_versions(spark, f"{model_dir}/export"), default=0
    )
    return f"{model_dir}/state/after-{latest_id}"
