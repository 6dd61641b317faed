"""Answering recommendation requests as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.functions.dates import utc_date
from sidefx.operators import requests as rq
from sidefx.session import cut_lineage
from sidefx.sources.schemas import EFFECT_REQUESTS
from sidefx.sources.storage import append_new_by_day

ANSWERS = "request_id BIGINT, ranking_json STRING, best_four_json STRING"
REJECTED = "request_id BIGINT, route STRING, received_at TIMESTAMP, error STRING"


def _received_day() -> Column:
    """The partition of a request; those without a time are filed under the first day of the epoch."""
    return F.coalesce(utc_date("received_at"), F.lit("1970-01-01").cast("date")).alias("received_day")


def stream_recommendations(
    spark: SparkSession,
    requests_dir: str,
    rates: DataFrame,
    answers_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Answer each new recommendation request once, against fixed rates.

    Each micro-batch is parsed, scored and answered with the batch operators;
    answers and rejected requests are appended by request_id, so a replayed
    batch writes nothing twice. Both tables are partitioned by the day on which
    requests were received, and only the batch's own days are searched.
    """
    reader = spark.readStream.schema(EFFECT_REQUESTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(requests_dir)

    def answer(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(rq.parse_requests(batch))
        days = parsed.select("request_id", _received_day())
        answers = rq.serve_recommendations(parsed, rq.recommend_drugs(parsed, rates)).join(days, "request_id")
        append_new_by_day(answers, answers_path, ANSWERS, "received_day", "request_id")
        rejected = parsed.where(~parsed["valid"]).select("request_id", "route", "received_at", "error", _received_day())
        append_new_by_day(rejected, quarantine_path, REJECTED, "received_day", "request_id")

    (
        stream.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
