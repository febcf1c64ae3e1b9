"""Token counts updated incrementally with each delivery, without rereading earlier logs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.sql import aliased_columns
from clickloom.operators.vocabulary import rank_tokens, aggregate_tokens
from clickloom.sources import files
from clickloom.sources.versions import get_latest_version_path, publish_version

COUNTS_SCHEMA = (
    "feature STRING, token STRING, token_count BIGINT, first_date DATE, last_date DATE, "
    "merge_action STRING"
)


class TokenStore:
    """A table of counts per feature and token, with a list of the deliveries merged into it.

    Both are published atomically as one version, so an interrupted merge leaves the previous
    version active and merges are idempotent per delivery. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]):
        self._spark = spark
        self._root = root
        self._columns = list(columns)

    def counts(self) -> DataFrame:
        """Return the stored counts. ``merge_action`` records the latest merge's effect per row."""
        return self._counts_in(get_latest_version_path(self._spark, self._root))

    def deliveries(self) -> list[str]:
        """Return the ids of the merged deliveries, oldest first."""
        return self._deliveries_in(get_latest_version_path(self._spark, self._root))

    def vocabulary(self, frequency_threshold: int) -> DataFrame:
        """Build a vocabulary from the stored counts, equivalent to fitting on all merged rows."""
        counts = self.counts().select("feature", "token", "token_count")
        return rank_tokens(counts, frequency_threshold)

    def merge(self, delivery_id: str, rows: DataFrame) -> bool:
        """Upsert token counts from rows with a ``logged_at`` column.

        Returns False if the delivery has already been merged.
        """
        latest_version_path = get_latest_version_path(self._spark, self._root)
        merged_ids = self._deliveries_in(latest_version_path)
        if delivery_id in merged_ids:
            return False
        agg_exprs = {
            "token_count": "count(*)",
            "first_date": "to_date(min(logged_at))",
            "last_date": "to_date(max(logged_at))",
        }
        counts = aggregate_tokens(rows, self._columns, agg_exprs).selectExpr(
            "*", "'inserted' AS merge_action"
        )
        if latest_version_path:
            counts = _upsert(self._counts_in(latest_version_path), counts)
        with publish_version(self._spark, self._root) as folder:
            counts.write.parquet(f"{folder}/counts")
            deliveries_json = json.dumps([*merged_ids, delivery_id])
            files.write_text(self._spark, f"{folder}/deliveries.json", deliveries_json)
        return True

    def _counts_in(self, folder: str | None) -> DataFrame:
        if folder is None:
            return create_small_dataframe(self._spark, [], COUNTS_SCHEMA)
        return self._spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")

    def _deliveries_in(self, folder: str | None) -> list[str]:
        if folder is None:
            return []
        return json.loads(files.read_text(self._spark, f"{folder}/deliveries.json"))


def _upsert(existing_counts: DataFrame, incoming_counts: DataFrame) -> DataFrame:
    agg_exprs = {
        "token_count": "sum(token_count)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
        "merge_action": """CASE
            WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged'
        END""",
    }
    combined_counts = existing_counts.selectExpr("*", "false AS is_new").unionByName(
        incoming_counts.selectExpr("*", "true AS is_new")
    )
    return combined_counts.groupBy("feature", "token").agg(*aliased_columns(agg_exprs))
