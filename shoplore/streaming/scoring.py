"""Streaming inference for recommendation requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity
from shoplore.plans.recommendations.model import FactorModel
from shoplore.plans.recommendations.serving import build_responses, parse_requests
from shoplore.runtime import materialize, set_aside
from shoplore.sources.tables import Database
from shoplore.sources.upserts import find_new_rows
from shoplore.streaming.runner import StreamRunner

RESPONSES_TABLE = "score_responses"


def serve_requests(
    requests: DataFrame,
    model: FactorModel,
    database: Database,
    runner: StreamRunner,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> StreamingQuery:
    """Append exactly one response per request ID, even for late or duplicate requests.

    The model is materialized once at startup, so the whole run uses the same model even if its files change.
    """
    responses = database.table(RESPONSES_TABLE, [grain.column])
    responses.recover()
    model_snapshot = FactorModel(
        materialize(model.persons), materialize(model.products), model.rank
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with set_aside(
            database.spark, find_new_rows(responses, batch, "request_id")
        ) as new_requests:
            responses.append(build_responses(new_requests, model_snapshot))

    return runner.start(
        parse_requests(requests).select("*", grain.of("received_at")), process_batch
    )
