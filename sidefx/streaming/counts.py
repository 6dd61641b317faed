"""Running weekly effect counts from landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.functions.dates import parse_yyyymmdd, week_start
from sidefx.functions.text import norm
from sidefx.operators.ingest import record_key
from sidefx.session import cut_lineage
from sidefx.sources.landed import stream_landed
from sidefx.sources.storage import read_or_empty


def _terms() -> Column:
    terms = F.transform(F.col("patient")["reaction"], lambda r: norm(r["reactionmeddrapt"]))
    return F.filter(terms, lambda t: t.isNotNull())


def record_effect_mentions(records: DataFrame, when: Column) -> DataFrame:
    """One row per record and distinct effect: `when` (a date or time), side_effect, mentions."""
    rows = records.select(when.alias("when"), _terms().alias("terms")).where(F.col("when").isNotNull())
    return rows.select("when", "terms", F.explode(F.array_distinct("terms")).alias("side_effect")).select(
        "when", "side_effect", F.size(F.filter("terms", lambda t: t == F.col("side_effect"))).alias("mentions")
    )


_KEYS = "record_key BIGINT, landed_day DATE, batch_id BIGINT"
_INCREMENTS = "week DATE, side_effect STRING, records BIGINT, mentions BIGINT, batch_id BIGINT"


def stream_effect_counts(
    spark: SparkSession, landed_dir: str, output_path: str, checkpoint_dir: str, glob: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Weekly counts of records naming each effect, and of mentions, over all landed records.

    Records without a valid receive date are left out; late records are counted
    in their week, however late their file lands. Equal landed rows count once:
    they share their landing time, so a micro-batch looks for its records among
    the stored keys of its own landing days only. Each micro-batch adds its own
    counts and keys under `output_path`, and `latest_counts` adds them up. A
    replayed batch replaces what it wrote before.
    """
    keys_path, increments_path = f"{output_path}/keys", f"{output_path}/increments"

    def add(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"record_key": record_key(), "landed_day": F.coalesce(F.to_date("landed_at"), F.lit("1970-01-01").cast("date"))}).dropDuplicates(["record_key"])
        stored = read_or_empty(spark, keys_path, _KEYS).where(F.col("batch_id") < batch_id)
        known = stored.join(keyed.select("landed_day").distinct(), "landed_day", "left_semi").select("record_key")
        fresh = cut_lineage(keyed.join(known, "record_key", "left_anti"))
        rows = record_effect_mentions(fresh, week_start(parse_yyyymmdd("receivedate")))
        counts = rows.groupBy(F.col("when").alias("week"), "side_effect").agg(
            F.count(F.lit(1)).alias("records"), F.sum("mentions").cast("long").alias("mentions")
        )
        new_keys = fresh.select("record_key", "landed_day")
        for df, path, by in ((new_keys, keys_path, ["batch_id", "landed_day"]), (counts, increments_path, ["batch_id"])):
            out = df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
            out.option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)

    (
        stream_landed(spark, landed_dir, glob, files_per_batch)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def latest_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The sums of all counts written by `stream_effect_counts`."""
    increments = read_or_empty(spark, f"{output_path}/increments", _INCREMENTS)
    return increments.groupBy("week", "side_effect").agg(F.sum("records").alias("records"), F.sum("mentions").alias("mentions"))


def watermarked_weekly_counts(
    spark: SparkSession, landed_dir: str, output_path: str, checkpoint_dir: str, glob: str | None = None,
    files_per_batch: int | None = None, lateness: str = "14 days",
) -> None:
    """Weekly effect counts by receive date that close a week once the receive-date
    watermark passes its end plus `lateness`; records arriving after that are dropped.

    The watermark is the latest receive date seen minus `lateness`. As Spark
    does for chained stateful operators, a row counts as late against the
    watermark of the micro-batch before its own.

    Weeks run Monday to Sunday (1970-01-05 was a Monday, four days after the
    epoch). Closed weeks are appended to Parquet files at `output_path`.
    """
    # One watermark, on the receive date, serves both the window and the
    # de-duplication: equal rows share their receive date.
    received = F.to_timestamp(parse_yyyymmdd("receivedate"))
    stream = (
        stream_landed(spark, landed_dir, glob, files_per_batch)
        .withColumn("record_key", record_key())
        .withColumn("received", received)
        .where(F.col("received").isNotNull())
        .withWatermark("received", lateness)
        .dropDuplicatesWithinWatermark(["record_key"])
    )
    rows = record_effect_mentions(stream, F.col("received"))
    counts = rows.groupBy(F.window("when", "7 days", "7 days", "4 days").alias("w"), "side_effect").agg(
        F.count(F.lit(1)).alias("records"), F.sum("mentions").cast("long").alias("mentions")
    )
    out = counts.select(F.col("w.start").cast("date").alias("week"), "side_effect", "records", "mentions")
    (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
