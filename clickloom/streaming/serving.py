"""Score prediction requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.sql import aliased_columns
from clickloom.operators.scoring import Model
from clickloom.sources.quarantine import select_valid_rows, rejected
from clickloom.sources.requests import decode_requests
from clickloom.streaming.sinks import StreamTable, start_foreach_batch
from clickloom.workspace import cached

PREDICTIONS = StreamTable(
    "predictions",
    "request_id BIGINT, probability DOUBLE, deliveries BIGINT",
    keys=("request_id",),
    merges={"deliveries": "sum(deliveries)"},
)
BAD_REQUESTS = StreamTable(
    "quarantine", "request_id BIGINT, body STRING, reason STRING"
)


def start_scoring(
    requests_df: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one prediction per request id into ``PREDICTIONS``, along with its delivery count.

    Requests are deduplicated in the sink table, since streaming state would retain every id forever.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_requests(batch_df, model.spec)) as decoded_df:
            agg_exprs = {"probability": "max(probability)", "deliveries": "count(*)"}
            predictions_df = (
                model.score(select_valid_rows(decoded_df))
                .groupBy("request_id")
                .agg(*aliased_columns(agg_exprs))
            )
            PREDICTIONS.add(predictions_df, output_dir, batch_id)
            rejected_df = rejected(decoded_df, "request_id", "body")
            BAD_REQUESTS.add(rejected_df.hint("rebalance"), output_dir, batch_id)

    return start_foreach_batch(
        requests_df.select("request_id", "body"), score_batch, output_dir, interval
    )
