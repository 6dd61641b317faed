"""Loading landed records into the report database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.functions.dates import utc_date
from sidefx.operators import ingest as ig
from sidefx.operators import ledger as ld
from sidefx.operators import registry as rg
from sidefx.session import cut_lineage
from sidefx.sources import schemas as sc
from sidefx.sources.layered import LayeredTables
from sidefx.sources.storage import append_new_by_day, overwrite_partitions, read_or_empty


def load_records(
    spark: SparkSession, raw: DataFrame, database_dir: str, ledger_path: str, skip_problems: bool = False, stored_dir: str | None = None
) -> DataFrame:
    """Append landed records to the report tables and mark their fetches entered.

    Every distinct record is loaded once: each table appends only records whose
    key it does not hold yet, so a rerun, or a run after a stop part-way through,
    adds nothing twice. The report tables are partitioned by landing day, and
    only the days of the incoming records are read for that check.

    Products and reaction terms keep the ids they are stored under, in
    `database_dir` or in the tables of `stored_dir` that these rows extend; only
    unseen ones are added to drugs and side_effects. With `skip_problems`,
    records that fail validation (beyond a bad age, sex or drug date) are left out.

    Returns one row per source_url: records, drug_rows, reaction_rows, results_entered.
    """
    source = ig.loadable(raw) if skip_problems else raw
    # A record without a landing time is filed under the first day of the epoch.
    day = F.coalesce(utc_date("landed_at"), F.lit("1970-01-01").cast("date"))
    records = cut_lineage(ig.distinct_records(source).withColumn("landed_day", day))
    days = cut_lineage(records.select("landed_day").distinct())
    d = database_dir.rstrip("/")
    known = LayeredTables(spark, [*([stored_dir] if stored_dir else []), d])
    # Products and terms go first: after a stop, the next run finds the ids that bridge rows already use.
    products = cut_lineage(rg.product_ids(records, known.drugs))
    rg.new_products(products).write.mode("append").parquet(f"{d}/drugs.parquet")
    terms = cut_lineage(rg.term_ids(records, known.side_effects))
    rg.new_terms(terms).write.mode("append").parquet(f"{d}/side_effects.parquet")
    drugs, reasons, effects = (f(records, "landed_day") for f in (ig.bridge_drugs, ig.bridge_indications, ig.bridge_effects))
    append_new_by_day(rg.with_assigned_ids(drugs, products, "drug_id"), f"{d}/patient_drugs.parquet", sc.PATIENT_DRUGS, days=days)
    append_new_by_day(rg.with_assigned_ids(reasons, products, "drug_id"), f"{d}/indications.parquet", sc.INDICATIONS, days=days)
    append_new_by_day(rg.with_assigned_ids(effects, terms, "side_effect_id"), f"{d}/patient_side_effects.parquet", sc.PATIENT_SIDE_EFFECTS, days=days)
    # Reports go last: a report row means its bridge rows are in place.
    append_new_by_day(ig.flatten_reports(records, "landed_day"), f"{d}/reports.parquet", sc.REPORTS, days=days)
    ledger = read_or_empty(spark, ledger_path, sc.INGEST_LEDGER)
    cut_lineage(ld.newly_entered(ledger, records)).write.mode("append").parquet(ledger_path)
    return ig.record_sizes(records).withColumn("results_entered", F.lit(1).cast("int"))


def merge_versions(candidates: DataFrame, table_dir: str, buckets: int = 16) -> DataFrame:
    """Merge report versions into the table of current reports, in place, and return it.

    Every version ever merged is kept beside the current ones. Both tables are
    partitioned by a hash of the safetyreportid: a merge adds the versions that
    are new, chooses again among all versions of the buckets it touches, and
    replaces those partitions alone. `buckets` has to stay the same for a table; a
    few hundred MB a bucket suit well. Merging the same versions again, or after a
    stop, gives the same table.
    """
    spark, d = candidates.sparkSession, table_dir.rstrip("/")
    bucket = F.pmod(F.xxhash64("safetyreportid"), F.lit(buckets).cast("long")).cast("int")
    incoming = cut_lineage(candidates.withColumn("bucket", bucket))
    touched = cut_lineage(incoming.select("bucket").distinct())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in incoming.schema)
    key = ["bucket", "origin", "patientid"]

    def stored() -> DataFrame:
        # At most one row per bucket, so that only the touched partitions are read.
        return read_or_empty(spark, f"{d}/versions", schema).join(F.broadcast(touched), "bucket", "left_semi")

    new = incoming.join(stored().select(key), key, "left_anti")
    new.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(f"{d}/versions")
    current = ld.latest_versions(stored()).withColumn("bucket", bucket)
    overwrite_partitions(current.hint("rebalance", F.col("bucket")), f"{d}/current", "bucket")
    return spark.read.schema(current.schema).parquet(f"{d}/current").drop("bucket")
