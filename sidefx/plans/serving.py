"""Answering a table of web requests in bulk and storing the answers by request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.config import DEFAULT_SERVE
from sidefx.operators import requests as rq
from sidefx.sources.storage import append_new

ANSWERS_SCHEMA = "request_id BIGINT, route STRING, response_json STRING"
QUARANTINE_SCHEMA = "request_id BIGINT, route STRING, received_at TIMESTAMP, error STRING"


def answer_requests(spark: SparkSession, requests: DataFrame, rates: DataFrame, out_dir: str) -> DataFrame:
    """Parse, answer and store every request once.

    Invalid requests go to a quarantine table with their error. Valid ones are
    answered by route (the ranking, the comparison table or the effect list)
    and appended to one answers table keyed by request_id; requests answered
    before are skipped, so reruns write nothing twice. Returns the answers table.
    """
    d = out_dir.rstrip("/")
    parsed = rq.parse_requests(requests)
    rejected = parsed.where(~F.col("valid")).select("request_id", "route", "received_at", "error")
    append_new(rejected, f"{d}/quarantined_requests", "request_id", QUARANTINE_SCHEMA)
    recs = rq.serve_recommendations(parsed, rq.recommend_drugs(parsed, rates), DEFAULT_SERVE.best_k).select(
        "request_id",
        F.lit(rq.RECOMMENDATION).alias("route"),
        F.to_json(F.struct(F.from_json("ranking_json", "array<string>").alias("ranking"),
                           F.from_json("best_four_json", "array<string>").alias("best_four"))).alias("response_json"),
    )
    comps = rq.serve_comparisons(parsed, rq.compare_drugs(parsed, rates)).select(
        "request_id", F.lit(rq.COMPARISON).alias("route"), "response_json"
    )
    lists = rq.serve_effect_lists(parsed, rates, DEFAULT_SERVE.effect_choices).select(
        "request_id", F.lit(rq.EFFECT_LIST).alias("route"), F.col("effects_json").alias("response_json")
    )
    append_new(recs.unionByName(comps).unionByName(lists), f"{d}/answers", "request_id", ANSWERS_SCHEMA)
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{d}/answers")
