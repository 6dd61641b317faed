"""Streaming jobs: each landed record counted once, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from sidefx.operators import ingest as ig
from sidefx.sources import schemas as sc
from sidefx.sources.tables import ReportTables
from sidefx.streaming import counts as scn
from sidefx.streaming import ingest as si


def _land_in_parts(spark, df, folder, parts):
    """Write `df` as `parts` files, one per call, as a landing process would."""
    os.makedirs(folder, exist_ok=True)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/part-{i}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_incremental_ingest_survives_restarts(spark, odd_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    staging = f"{scratch}/staging"
    landed = f"{scratch}/landed"
    parts = _land_in_parts(spark, raw, staging, 3)
    ledger = f"{scratch}/ledger.parquet"
    spark.read.schema(sc.INGEST_LEDGER).parquet(f"{odd_dir}/ingest_ledger.parquet").write.parquet(ledger)
    db, ckpt = f"{scratch}/db", f"{scratch}/ckpt"
    os.makedirs(landed)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{landed}/part-{i}.parquet")
        si.ingest_incremental(spark, landed, db, ledger, ckpt, files_per_batch=1)
    si.ingest_incremental(spark, landed, db, ledger, ckpt, files_per_batch=1)
    loaded = ReportTables(spark, db).reports
    expected = ig.flatten_reports(ig.distinct_records(raw))
    assert loaded.count() == expected.count() == raw.distinct().count()
    assert sorted(loaded.collect()) == sorted(expected.collect())


def test_stream_effect_counts_equal_a_brute_force_count(spark, odd_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    landed = f"{scratch}/landed"
    for i, p in enumerate(_land_in_parts(spark, raw, f"{scratch}/staging", 2)):
        os.makedirs(landed, exist_ok=True)
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{landed}/part-{i}.parquet")
    out = f"{scratch}/counts"
    scn.stream_effect_counts(spark, landed, out, f"{scratch}/ckpt", files_per_batch=1)
    got = {(r.week, r.side_effect): (r.records, r.mentions) for r in scn.latest_counts(spark, out).collect()}

    expected = defaultdict(lambda: [0, 0])
    seen = set()
    for row in raw.collect():
        key = repr(row)
        if key in seen:
            continue
        seen.add(key)
        d = row.receivedate
        if not (d and len(d) == 8 and d.isdigit()):
            continue
        try:
            day = dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
        except ValueError:
            continue
        week = day - dt.timedelta(days=day.weekday())
        terms = []
        for r in (row.patient.reaction if row.patient and row.patient.reaction else []):
            t = (r.reactionmeddrapt or "").strip(" ").upper() if r else ""
            if t:
                terms.append(t)
        for t in set(terms):
            expected[(week, t)][0] += 1
            expected[(week, t)][1] += terms.count(t)
    assert got == {k: tuple(v) for k, v in expected.items()}


def _record(spark, rid, date, terms, landed):
    # A made-up landed record with only the fields the weekly counts read.
    patient = {"patientonsetage": None, "patientweight": None, "patientsex": None,
               "reaction": [{"reactionmeddrapt": t} for t in terms], "drug": None}
    row = (rid, date, "1", None, None, None, None, patient, "u", landed)
    return spark.createDataFrame([row], sc.RAW_REPORTS)


def test_watermarked_weeks_drop_records_later_than_the_allowance(spark, scratch):
    import datetime as dt

    landed = f"{scratch}/landed"
    os.makedirs(landed)
    t0 = dt.datetime(2014, 7, 1, 12, 0)
    # Spark drops a row as late once the watermark of the batch before its own
    # has passed it, so one more batch (E) separates the advance (C) from the
    # late record (D).
    files = [
        [("A", "20140303", ["NAUSEA", "nausea", "RASH"]), ("B", "20140305", ["NAUSEA"])],
        [("C", "20140601", ["HEADACHE"])],
        [("E", "20140602", ["HEADACHE"])],
        [("D", "20140304", ["NAUSEA"])],
    ]
    for i, rows in enumerate(files):
        df = None
        for rid, date, terms in rows:
            r = _record(spark, rid, date, terms, t0 + dt.timedelta(hours=i))
            df = r if df is None else df.unionByName(r)
        df.coalesce(1).write.parquet(f"{scratch}/staging-{i}")
        part = [f for f in os.listdir(f"{scratch}/staging-{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch}/staging-{i}/{part}", f"{landed}/part-{i}.parquet")
        # Files are read in order of modification time.
        os.utime(f"{landed}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    out = f"{scratch}/weeks"
    scn.watermarked_weekly_counts(spark, landed, out, f"{scratch}/ckpt", files_per_batch=1, lateness="14 days")
    got = {(r.week, r.side_effect): (r.records, r.mentions) for r in spark.read.parquet(out).collect()}
    week = dt.date(2014, 3, 3)
    # Record D arrived after the watermark passed its week, so it is not counted.
    assert got[(week, "NAUSEA")] == (2, 3)
    assert got[(week, "RASH")] == (1, 1)
    # The weeks of C and E are still open when the input ends.
    assert (dt.date(2014, 5, 26), "HEADACHE") not in got
