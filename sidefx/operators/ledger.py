"""The fetch ledger: which source fetches have been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidefx.functions.ranking import highest_id, new_ids
from sidefx.functions.text import norm


def pending_batches(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed fetches not marked entered: source_url, records, first/last landed_at, in_ledger.

    `records` are distinct landed rows. A URL counts as entered when any of its
    ledger rows has results_entered = 1.
    """
    per_url = records.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    status = ledger.groupBy(F.col("queryurl").alias("source_url")).agg(
        F.max(F.coalesce(F.col("results_entered") == 1, F.lit(False))).alias("entered")
    )
    return (
        per_url.join(status, "source_url", "left")
        .where(~F.coalesce("entered", F.lit(False)))
        .select("source_url", "records", "first_landed_at", "last_landed_at", F.col("entered").isNotNull().alias("in_ledger"))
    )


def mark_entered_batches(ledger: DataFrame, landed_urls: DataFrame) -> DataFrame:
    """The ledger after loading: known URLs marked entered, a new row per unknown URL.

    New ids lie above every existing id and are unique. Rerunning on the result
    changes nothing.
    """
    urls = landed_urls.select(F.col("source_url").alias("queryurl")).distinct().withColumn("_landed", F.lit(True))
    updated = ledger.join(urls, "queryurl", "left").select(
        "queryid",
        "queryurl",
        F.when(F.col("_landed"), F.lit(1)).otherwise(F.col("results_entered")).cast("int").alias("results_entered"),
    )
    unknown = urls.join(ledger.select("queryurl"), "queryurl", "left_anti")
    added = unknown.select(
        new_ids(["queryurl"], highest_id(ledger, "queryid")).alias("queryid"), "queryurl", F.lit(1).cast("int").alias("results_entered")
    )
    return updated.unionByName(added)


def newly_entered(ledger: DataFrame, landed_urls: DataFrame) -> DataFrame:
    """One ledger row for each landed URL that no row marks entered yet.

    Appended to the ledger, they mark the URLs entered: a URL counts as entered
    when any of its rows says so. Only the batch's own URLs are written. Both
    sides are grouped by URL, so that the ledger never goes to one place.
    """
    landed = landed_urls.select(F.col("source_url").alias("queryurl"), F.lit(False).alias("_entered"))
    entered = ledger.where("results_entered = 1 and queryurl is not null").select("queryurl", F.lit(True).alias("_entered"))
    sides = landed.unionByName(entered).groupBy("queryurl").agg(F.max("_entered").alias("_entered"))
    fresh = sides.where(~F.col("_entered")).select("queryurl")
    return fresh.select(new_ids(["queryurl"], highest_id(ledger, "queryid")).alias("queryid"), "queryurl", F.lit(1).cast("int").alias("results_entered"))


#: The published columns of a report version, in the order that settles ties.
VERSION_VALUES = ["age", "sex", "country", "seriousness", "death", "n_drugs", "n_side_effects"]


def stored_versions(stored: DataFrame) -> DataFrame:
    """Stored reports as candidates for the current version of their safetyreportid."""
    return stored.withColumn("country", norm("country")).select(
        "safetyreportid", "receivedate", *VERSION_VALUES, "patientid", F.lit("stored").alias("origin"), F.lit(None).cast("timestamp").alias("landed_at")
    )


def landed_versions(landed: DataFrame) -> DataFrame:
    """Flattened distinct landed records, with their `landed_at`, as candidates."""
    return landed.select("safetyreportid", "receivedate", *VERSION_VALUES, "patientid", F.lit("raw").alias("origin"), "landed_at")


def latest_versions(candidates: DataFrame) -> DataFrame:
    """The current version of each safetyreportid, and of how many it was chosen.

    The latest receivedate wins (NULL oldest); ties go to a landed record over a
    stored one, then to the later landing, then to the larger patientid of stored
    reports. Records that still tie are ordered by their values, the larger first.
    """
    order = F.struct(
        "receivedate",
        (F.col("origin") == "raw").alias("_landed"),
        F.unix_micros("landed_at").alias("_at"),
        F.when(F.col("origin") == "stored", F.col("patientid")).alias("_stored"),
        *VERSION_VALUES,
    )
    winner = F.max_by(F.struct("origin", "receivedate", *VERSION_VALUES), order)
    chosen = candidates.groupBy("safetyreportid").agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
    return chosen.select("safetyreportid", "w.origin", "versions", "w.receivedate", *[f"w.{c}" for c in VERSION_VALUES])
