"""Landed records: typed rows, keys, dimensions, checks and loading."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sidefx.operators import ingest as ig
from sidefx.operators import ingest_sql
from sidefx.operators import ledger as ld
from sidefx.plans import ingest_jobs as ij
from sidefx.plans.loading import load_records
from sidefx.sources import schemas as sc
from sidefx.sources.landed import read_report_json

from tests.conftest import canonical_rows, duck_over

KEYLESS = [
    ("flatten_reports", ij.flatten_reports, ingest_sql.FLATTEN_REPORTS_SQL),
    ("explode_drugs", ij.explode_drugs, ingest_sql.EXPLODE_DRUGS_SQL),
    ("explode_indications", ij.explode_indications, ingest_sql.EXPLODE_INDICATIONS_SQL),
    ("explode_effects", ij.explode_effects, ingest_sql.EXPLODE_EFFECTS_SQL),
    ("build_drug_dimension", ij.build_drug_dimension, ingest_sql.BUILD_DRUG_DIMENSION_SQL),
    ("build_effect_dimension", ij.build_effect_dimension, ingest_sql.BUILD_EFFECT_DIMENSION_SQL),
    ("late_arrivals", ij.late_arrivals, ingest_sql.LATE_ARRIVALS_SQL),
    ("validate_raw_records", ij.validate_raw_records, ingest_sql.VALIDATE_RAW_RECORDS_SQL),
    ("pending_batches", ij.pending_batches, ingest_sql.PENDING_BATCHES_SQL),
    ("current_reports", ij.current_reports, ingest_sql.CURRENT_REPORTS_SQL),
    ("assign_stored_ids", ij.assign_stored_ids, ingest_sql.STORED_IDS_SQL),
    ("ingest_report_files", ij.ingest_report_files, ingest_sql.INGEST_REPORT_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", KEYLESS, ids=[c[0] for c in KEYLESS])
def test_matches_reference_sql_without_keys(spark, data_dir, folder, name, job, sql):
    base = f"{data_dir}/{folder}"
    con = duck_over(base)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected_rows = rel.fetchall()
    actual_rows = [tuple(r) for r in job(spark, base).select(*cols).collect()]
    assert canonical_rows(actual_rows) == canonical_rows(expected_rows)


def test_keys_are_unique_per_record_and_stable(spark, odd_dir):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    keyed = raw.withColumn("k", ig.record_key())
    distinct_rows = raw.distinct().count()
    assert keyed.select("k").distinct().count() == distinct_rows
    again = raw.repartition(7).withColumn("k", ig.record_key())
    assert sorted(r.k for r in keyed.select("k").collect()) == sorted(r.k for r in again.select("k").collect())
    drugs = ij.build_drug_dimension(spark, odd_dir)
    assert drugs.select("drug_id").distinct().count() == drugs.count()


def test_gzipped_json_reports(spark, scratch):
    # Two invented report records in the shape the source API returns.
    text = (
        '{"results": ['
        '{"safetyreportid": "R1", "receivedate": "20140131", "serious": "1", "seriousnesshospitalization": "1",'
        ' "primarysource": {"reportercountry": " us"},'
        ' "patient": {"patientonsetage": "54", "patientweight": "70.5", "patientsex": "2",'
        '  "reaction": [{"reactionmeddrapt": "Nausea"}, {"reactionmeddrapt": "DIZZINESS"}],'
        '  "drug": [{"medicinalproduct": "Alpha 10 mg", "drugindication": "Anxiety", "drugstartdate": "20140101",'
        '            "drugenddate": "20140111", "openfda": {"brand_name": ["ALPHA"], "generic_name": ["ALPHAZINE"]}},'
        '           {"medicinalproduct": "ALPHA.", "drugstartdate": "201401"}]}},'
        '{"safetyreportid": "R2", "receivedate": "20140231", "patient": {"patientonsetage": "n/a"}}]}'
    )
    import gzip

    os.makedirs(f"{scratch}/landed")
    with gzip.open(f"{scratch}/landed/part-1.json.gz", "wt") as fh:
        fh.write(text)
    records = read_report_json(spark, f"{scratch}/landed")
    assert records.where(F.col("source_url").endswith("part-1.json.gz") & F.col("landed_at").isNotNull()).count() == 2
    keyed = ig.distinct_records(records)
    flat = {r.safetyreportid: r for r in ig.flatten_reports(keyed).collect()}
    assert flat["R1"].country == "US" and flat["R1"].age == 54.0 and flat["R1"].n_drugs == 2 and flat["R1"].n_side_effects == 2
    assert flat["R2"].receivedate is None and flat["R2"].age is None and flat["R2"].n_drugs == 0
    drugs = sorted(ig.explode_drugs(keyed).collect(), key=lambda r: r.drug_position)
    assert (drugs[0].drugenddate - drugs[0].drugstartdate).days == 10
    assert drugs[1].drugstartdate is None
    ind = sorted(ig.explode_indications(keyed).collect(), key=lambda r: r.drug_position)
    assert [r.drugindication for r in ind] == ["ANXIETY", None]
    dims = {r.medicinalproduct: r for r in ig.build_drug_dimension(keyed).collect()}
    assert dims["Alpha 10 mg"].brand_name == "ALPHA" and dims["Alpha 10 mg"].substance_name is None


def test_loading_twice_adds_nothing(spark, odd_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    ledger = f"{scratch}/ledger.parquet"
    spark.read.schema(sc.INGEST_LEDGER).parquet(f"{odd_dir}/ingest_ledger.parquet").write.parquet(ledger)
    summary = load_records(spark, raw, f"{scratch}/db", ledger)
    first = summary.agg(F.sum("records")).first()[0]
    counts = {t: spark.read.parquet(f"{scratch}/db/{t}.parquet").count() for t in ("reports", "patient_drugs", "patient_side_effects", "drugs")}
    assert counts["reports"] == raw.distinct().count() == first
    load_records(spark, raw, f"{scratch}/db", ledger)
    again = {t: spark.read.parquet(f"{scratch}/db/{t}.parquet").count() for t in counts}
    assert again == counts
    marked = spark.read.parquet(ledger)
    urls = {r.source_url for r in raw.select("source_url").distinct().collect()}
    entered = {r.queryurl for r in marked.where("results_entered = 1").collect()}
    assert urls <= entered
    assert marked.select("queryid").distinct().count() == marked.count()


def test_mark_entered_is_idempotent_and_ids_do_not_clash(spark, odd_dir):
    ledger = spark.read.schema(sc.INGEST_LEDGER).parquet(f"{odd_dir}/ingest_ledger.parquet")
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    once = ld.mark_entered_batches(ledger, raw.select("source_url"))
    once_rows = sorted(once.collect())
    assert once.select("queryid").distinct().count() == once.count()
    assert once.count() == ledger.count() + raw.select("source_url").distinct().join(
        ledger.select(F.col("queryurl").alias("source_url")), "source_url", "left_anti"
    ).count()
    twice = ld.mark_entered_batches(spark.createDataFrame(once_rows, ledger.schema), raw.select("source_url"))
    assert sorted(twice.collect()) == once_rows


def test_ledger_survives_a_stop_while_it_is_replaced(spark, scratch):
    from sidefx.sources.storage import read_or_empty, replace_table

    path = f"{scratch}/ledger.parquet"
    ledger = lambda: read_or_empty(spark, path, sc.INGEST_LEDGER)
    assert ledger().count() == 0
    for url in ("a", "b"):
        replace_table(ld.mark_entered_batches(ledger(), spark.createDataFrame([(url,)], "source_url string")), path)
    assert sorted(r.queryurl for r in ledger().collect()) == ["a", "b"]
    # As after a stop between putting the old version aside and naming the new one.
    os.rename(path, f"{path}.replaced-{'9' * 20}")
    assert sorted(r.queryurl for r in ledger().collect()) == ["a", "b"]
    replace_table(ld.mark_entered_batches(ledger(), spark.createDataFrame([("c",)], "source_url string")), path)
    assert sorted(r.queryurl for r in ledger().collect()) == ["a", "b", "c"]


def test_quarantine_split(spark, odd_dir):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    problems = ig.record_problems(raw)
    hard = problems.where(F.size(F.filter("problems", lambda x: ~x.isin(*ig.SOFT_PROBLEMS))) > 0).count()
    assert ig.loadable(raw).count() == raw.count() - hard


def test_drug_name_map_round_trips_through_csv(spark, odd_dir, scratch):
    from sidefx.operators.names import canonical_drug_names
    from sidefx.plans.publish import write_drug_name_map

    drugs = spark.read.schema(sc.DRUGS).parquet(f"{odd_dir}/drugs.parquet")
    names = spark.read.schema(sc.DRUG_NAMES).parquet(f"{odd_dir}/drug_names.parquet")
    canonical = canonical_drug_names(drugs, names)
    back = write_drug_name_map(canonical, scratch)
    assert sorted(back.collect()) == sorted(canonical.collect())
    assert sorted(spark.read.parquet(f"{scratch}/drug_name_map").collect()) == sorted(canonical.collect())



def test_streaming_ingest_of_api_files(spark, scratch):
    import gzip

    from sidefx.sources.tables import ReportTables
    from sidefx.streaming.ingest import ingest_incremental

    os.makedirs(f"{scratch}/api")
    # Two made-up API files with one report each; the second repeats the first file's report.
    body = '{"results": [{"safetyreportid": "R%d", "receivedate": "20140131", "patient": {"reaction": [{"reactionmeddrapt": "RASH"}]}}]}'
    for i, rid in enumerate((1, 2)):
        with gzip.open(f"{scratch}/api/fetch-{i}.json.gz", "wt") as fh:
            fh.write(body % rid)
    ledger = f"{scratch}/ledger.parquet"
    ingest_incremental(spark, f"{scratch}/api", f"{scratch}/db", ledger, f"{scratch}/ckpt", file_format="json")
    ingest_incremental(spark, f"{scratch}/api", f"{scratch}/db", ledger, f"{scratch}/ckpt", file_format="json")
    reports = ReportTables(spark, f"{scratch}/db").reports
    assert sorted(r.safetyreportid for r in reports.collect()) == ["R1", "R2"]
    assert spark.read.parquet(ledger).where("results_entered = 1").count() == 2


def test_known_products_and_terms_keep_their_ids(spark, odd_dir, scratch):
    from sidefx.operators import registry as rg
    from sidefx.sources.layered import LayeredTables

    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    load_records(spark, raw, f"{scratch}/new", f"{scratch}/ledger.parquet", stored_dir=odd_dir)
    tables = LayeredTables(spark, [odd_dir, f"{scratch}/new"])
    for ids in (rg.product_ids(raw, tables.drugs), rg.term_ids(raw, tables.side_effects)):
        # All are stored now, each new one under an id of its own.
        assert ids.where("stored_id is null or id <> stored_id").count() == 0
    before = spark.read.schema(sc.DRUGS).parquet(f"{odd_dir}/drugs.parquet")
    added = spark.read.parquet(f"{scratch}/new/drugs.parquet")
    first = rg.product_ids(raw, before)
    assert 0 < added.count() == first.where("stored_id is null").count() < first.count()
    assert tables.drugs.groupBy("drug_id").count().where("count > 1").count() == before.groupBy("drug_id").count().where("count > 1").count()
    # The rows of reports point at the products they name.
    named = tables.patient_drugs.join(spark.read.parquet(f"{scratch}/new/reports.parquet").select("patientid"), "patientid")
    found = named.join(tables.drugs, "drug_id").groupBy("medicinalproduct").count()
    expected = ig.explode_drugs(ig.distinct_records(raw)).groupBy("medicinalproduct").count()
    assert canonical_rows(found.collect()) == canonical_rows(expected.collect())


def test_only_touched_buckets_are_replaced(spark, small_dir, scratch):
    from sidefx.plans.loading import merge_versions

    reports = spark.read.schema(sc.REPORTS).parquet(f"{small_dir}/reports.parquet")
    merge_versions(ld.stored_versions(reports), scratch, buckets=8)
    files = lambda: {(d, f) for d, _, names in os.walk(f"{scratch}/current") for f in names if f.endswith(".parquet")}
    before = files()
    old = reports.where("safetyreportid is not null and receivedate is not null").orderBy("patientid").first()
    newer = spark.createDataFrame([old], reports.schema).withColumns({"landed_at": F.lit("2014-08-01").cast("timestamp"), "age": F.lit(33.0)})
    for _ in range(2):  # landing again changes nothing
        now = merge_versions(ld.landed_versions(newer), scratch, buckets=8)
        row = now.where(F.col("safetyreportid") == old.safetyreportid).collect()
        assert [(r.origin, r.age) for r in row] == [("raw", 33.0)]
        assert row[0].versions == reports.where(F.col("safetyreportid") == old.safetyreportid).count() + 1
    kept = before & files()
    assert len({d for d, _ in before - kept}) == 1 and len({d for d, _ in kept}) == len({d for d, _ in before}) - 1
    assert now.count() == reports.select("safetyreportid").distinct().count()


def test_a_batch_writes_only_its_own_urls(spark, scratch):
    from sidefx.sources.storage import compact_table

    ledger = spark.createDataFrame([(1, "a", 1), (2, "b", None), (2, "b", 0)], sc.INGEST_LEDGER)
    urls = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "source_url string")
    added = ld.newly_entered(ledger, urls)
    assert sorted((r.queryurl, r.results_entered) for r in added.collect()) == [("b", 1), ("c", 1)]
    assert added.where("queryid > 2").select("queryid").distinct().count() == 2
    assert ld.newly_entered(ledger.unionByName(added), urls).count() == 0
    path = f"{scratch}/ledger.parquet"
    for _ in range(3):
        ledger.coalesce(1).write.mode("append").parquet(path)
    assert not compact_table(spark, path, sc.INGEST_LEDGER)
    assert compact_table(spark, path, sc.INGEST_LEDGER, most_files=2)
    assert spark.read.parquet(path).count() == 9


@pytest.mark.parametrize("table,id", [("drugs", "drug_id"), ("side_effects", "side_effect_id")])
def test_bridge_rows_are_never_sent_whole_to_get_their_ids(spark, table, id):
    from sidefx.operators import registry as rg

    # The planner takes these rows for few, and the ids, which come from a join, for many.
    bridge = spark.range(40).select(F.col("id").alias("patientid"), (F.col("id") % 4).alias(id))
    keys = spark.range(4).select(F.col("id").alias("content_key"))
    ids = keys.crossJoin(spark.range(1_000_000).where("id = 7").select((F.col("id") * 10).alias("id")))
    found = rg.with_assigned_ids(bridge, ids, id)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("HashJoin.*BuildLeft", plan), table
    assert sorted(map(tuple, found.distinct().collect())) == [(i, 70) for i in range(40)]


def test_the_ledger_is_not_sent_whole_to_find_new_urls(spark):
    ledger = spark.createDataFrame([(1, "a", 1), (2, None, 1)], sc.INGEST_LEDGER)
    added = ld.newly_entered(ledger, spark.createDataFrame([("a",), ("b",), (None,)], "source_url string"))
    assert "Join" not in added._jdf.queryExecution().executedPlan().toString()
    assert {r.queryurl for r in added.collect()} == {"b", None}


def test_known_days_spare_a_second_reading(spark, scratch):
    from sidefx.sources.storage import append_new_by_day

    rows = spark.createDataFrame([(1, "2014-07-01"), (2, "2014-07-02")], "patientid long, day string").select("patientid", F.to_date("day").alias("landed_day"))
    read = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(rows.rdd.map(lambda r: read.add(1) or r), rows.schema)
    for _ in range(2):
        append_new_by_day(counted, f"{scratch}/rows", "patientid BIGINT", days=rows.select("landed_day").distinct())
    assert read.value == 4 and spark.read.parquet(f"{scratch}/rows").count() == 2
