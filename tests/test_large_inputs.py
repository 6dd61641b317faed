"""Results that only show on larger or less tidy inputs: ranks over many partitions, long chains, late files, table folders."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from sidefx.functions.graphs import connected_components
from sidefx.functions.ranking import global_rank
from sidefx.operators.signals import fit_gamma_mixture
from sidefx.plans import rate_jobs, stream_jobs
from sidefx.sources import schemas as sc
from sidefx.sources.tables import ReportTables
from sidefx.streaming import counts


@pytest.mark.parametrize("n", [200_000, 3_000_000])
def test_global_rank_keeps_every_row(spark, n):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.range(n).select("id", F.xxhash64("id").alias("k"), F.concat(F.lit("text "), F.sha2(F.col("id").cast("string"), 256)).alias("t"))
        ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()])
        found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(found) == (n, n, 1, n)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).select(F.format_string("d%03d", "id").alias("src"), F.format_string("d%03d", F.col("id") + 1).alias("dst"))
    found = connected_components(edges).collect()
    assert len(found) == 151 and {r.component for r in found} == {"d000"}


def test_late_files_count_in_any_order(spark, small_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{small_dir}/raw_reports.parquet")
    days = [r[0] for r in raw.select(F.to_date("landed_at")).distinct().orderBy(F.to_date("landed_at")).collect()]
    files = []
    for i in range(5):
        own = days[i * len(days) // 5 : (i + 1) * len(days) // 5]
        raw.where(F.to_date("landed_at").isin(own)).coalesce(1).write.parquet(f"{scratch}/staging-{i}")
        files += [f"{scratch}/staging-{i}/{f}" for f in os.listdir(f"{scratch}/staging-{i}") if f.endswith(".parquet")]
    results = []
    for name, order in (("old-first", files), ("new-first", files[::-1])):
        os.makedirs(f"{scratch}/{name}")
        for i, f in enumerate(order):
            os.link(f, f"{scratch}/{name}/{i}.parquet")
            os.utime(f"{scratch}/{name}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        counts.stream_effect_counts(spark, f"{scratch}/{name}", f"{scratch}/{name}-out", f"{scratch}/{name}-state", files_per_batch=1)
        results.append(sorted(counts.latest_counts(spark, f"{scratch}/{name}-out").collect()))
    assert results[0] == results[1] and len(results[0]) > 100


@pytest.mark.parametrize("job", ["ingest_incremental", "stream_effect_counts", "watermarked_weekly_counts", "stream_recommendations", "streaming_signal_alerts"])
def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch, job):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if name.startswith(("raw_reports", "effect_requests")):
            spark.read.parquet(f"{small_dir}/{name}").repartition(3).write.parquet(f"{folder}/{name}")
        else:
            shutil.copy(f"{small_dir}/{name}", f"{folder}/{name}")
    run = getattr(stream_jobs, job)
    one, parts = run(spark, small_dir), run(spark, folder)
    if job == "streaming_signal_alerts":
        one, parts = (x.select("drug_short_name", "side_effect") for x in (one, parts))
    assert one.count() > 0
    assert sorted(map(str, one.collect())) == sorted(map(str, parts.collect()))


def test_prior_is_found_again_without_the_zeros():
    draw = np.random.default_rng(4)
    n = 60_000
    first = draw.random(n) < 0.2
    ratio = np.where(first, draw.gamma(2.0, 1 / 0.5, n), draw.gamma(4.0, 1 / 5.0, n))
    expected = np.exp(draw.normal(0.5, 1.0, n)).round(1) + 0.1
    reports = draw.poisson(ratio * expected)
    seen = reports > 0
    cells, weights = np.unique(np.stack([reports[seen], expected[seen]]), axis=1, return_counts=True)
    a1, b1, a2, b2, p = fit_gamma_mixture([(a, e, w) for (a, e), w in zip(cells.T, weights, strict=True)])
    assert abs(p * a1 / b1 + (1 - p) * a2 / b2 - ratio.mean()) < 0.12 * ratio.mean()


@pytest.mark.parametrize("job", ["canonical_drug_names", "top_indications", "supported_drugs", "select_cohort", "build_effect_rates", "default_rankings"])
def test_rate_jobs_return_what_they_stored(spark, odd_dir, job):
    found = getattr(rate_jobs, job)(spark, odd_dir)
    work = spark.conf.get("spark.checkpoint.dir")
    assert found.count() == 0 or all(work in f for f in found.inputFiles())
