"""First-time PRR alerts as landed records stream in.

State lives in Parquet tables partitioned by micro-batch id: the keys of records
counted, the counts each batch adds, the alerts it raises, and now and then a
snapshot of all counts. A batch only reads partitions of earlier batches and
overwrites its own, so a batch replayed after a failure produces the same result
instead of counting twice. What it reads doesn't grow with the stream: the last
snapshot and the counts added since, which the vocabulary bounds, and the keys of
records that landed on the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.functions.dates import utc_date
from sidefx.operators.ingest import distinct_records, record_tasks
from sidefx.operators.totals import TOTALS, count_totals, record_drugs_and_effects, tables_from_totals
from sidefx.operators.signals import prr_columns
from sidefx.session import cut_lineage
from sidefx.sources.landed import stream_landed
from sidefx.sources.storage import overwrite_partitions, read_or_empty

#: A snapshot is written after so many batches.
SNAPSHOT_EVERY = 20

_KEYS = "patientid BIGINT, landed_day DATE, batch_id BIGINT"
_INCREMENTS = "batch_id BIGINT, kind STRING, drug_short_name STRING, side_effect STRING, n BIGINT"
_ALERTS = "batch_id BIGINT, drug_short_name STRING, side_effect STRING, a BIGINT, prr DOUBLE, chi2 DOUBLE"


def totals_until(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The counts of all batches up to `batch_id`: the last snapshot before it and what was added since."""
    snapshots = read_or_empty(spark, f"{state_dir}/snapshots", _INCREMENTS).where(F.col("batch_id") < batch_id)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    added = spark.read.schema(_INCREMENTS).parquet(f"{state_dir}/increments").where(F.col("batch_id") <= batch_id)
    if last is not None:
        added = added.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))
    return added.groupBy(*TOTALS).agg(F.sum("n").alias("n"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, drug_names: DataFrame, state_dir: str) -> None:
    """Count a batch's new records and append first-time alerts."""
    keys_path, inc_path, alerts_path = (f"{state_dir}/{n}" for n in ("keys", "increments", "alerts"))
    earlier, this = F.col("batch_id") < batch_id, F.lit(batch_id).cast("long").alias("batch_id")
    # Equal records share their landing time, so only keys of the batch's days are read.
    day = F.coalesce(utc_date("landed_at"), F.lit("1970-01-01").cast("date"))
    tasks = record_tasks(batch)
    found = distinct_records(batch, tasks).withColumn("landed_day", day)
    seen = read_or_empty(spark, keys_path, _KEYS).where(earlier).join(found.select("landed_day").distinct(), "landed_day", "left_semi")
    # The key covers the landing time, and alone it keeps records in the tasks they were dealt to.
    records = cut_lineage(found.join(seen.select("patientid"), "patientid", "left_anti"))
    overwrite_partitions(records.select("patientid", "landed_day", this), keys_path, "landed_day", "batch_id")
    drugs, effects = record_drugs_and_effects(records, drug_names, tasks)
    overwrite_partitions(count_totals(drugs, effects).withColumn("batch_id", this), inc_path, "batch_id")
    totals = totals_until(spark, state_dir, batch_id)
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        overwrite_partitions(totals.withColumn("batch_id", this), f"{state_dir}/snapshots", "batch_id")
    raised = read_or_empty(spark, alerts_path, _ALERTS).where(earlier).select("drug_short_name", "side_effect")
    signals = tables_from_totals(totals).where("a >= 3").select("drug_short_name", "side_effect", "a", *prr_columns()).where("signal")
    fresh = signals.join(raised, ["drug_short_name", "side_effect"], "left_anti")
    overwrite_partitions(fresh.select(this, "drug_short_name", "side_effect", "a", "prr", "chi2"), alerts_path, "batch_id")


def streaming_signal_alerts(
    spark: SparkSession,
    landed_dir: str,
    drug_names: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process every landed file not seen before, raising alerts batch by batch, then stop."""
    stream = stream_landed(spark, landed_dir, glob, files_per_batch)
    names = drug_names.select("drug_short_id", "drug_short_name")
    (
        stream.writeStream.foreachBatch(lambda df, i: process_batch(df.sparkSession, df, i, names, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
