"""Streams end where the batch jobs end, across batches and restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from strata.plans import history, ingest
from strata.plans.inputs import Inputs
from strata.session import fresh_work_dir
from strata.sources import schemas
from strata.streaming import jobs


def split_into_files(df, folder, column, parts):
    """Write ``df`` as ``parts`` files, ordered by ``column``, to stand in for arrivals."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/part_{i}")
    return [f"{folder}/part_{i}" for i in range(1, parts + 1)]


def stream_of(spark, name, folder):
    return (spark.readStream.schema(schemas.BY_NAME[name]).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_page_stream_with_copies_across_batches_and_a_restart(spark, sf001):
    inputs = Inputs(spark, sf001)
    pages = inputs.pages
    as_of = inputs.pages_run_day()
    base = fresh_work_dir(spark, "page-stream-test")
    src = f"{base}/source"
    first, second = split_into_files(pages, src + "_all", "page_id", 2)
    # the second arrival repeats a few pages of the first
    spark.read.parquet(first).unionByName(spark.read.parquet(second)).write.parquet(f"{src}/a")
    work = f"{base}/work"
    jobs.stream_page_ingest(spark, stream_of(spark, "release_pages", src), work, as_of)
    spark.read.parquet(first).limit(5).write.parquet(f"{src}/b")
    out = jobs.stream_page_ingest(spark, stream_of(spark, "release_pages", src), work, as_of)
    want = ingest.release_ingest(spark, sf001, as_of)
    assert Counter(rows_of_spark(out)) == Counter(rows_of_spark(want))


def test_snapshot_stream_equals_backfill_after_restarts(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    base = fresh_work_dir(spark, "snapshot-stream-test")
    src = f"{base}/source"
    files = split_into_files(inputs.snapshots, f"{base}/parts", "loaded_at", 4)
    work = f"{base}/work"
    # rows arrive in load order, one file per run; every run restarts from the checkpoint
    for i, f in enumerate(files):
        spark.read.parquet(f).write.parquet(f"{src}/{i}")
        out = jobs.stream_snapshot_history(spark, stream_of(spark, "release_snapshots", src),
                                           inputs.history, work,
                                           input_complete=i == len(files) - 1)
    want = history.history_backfill(spark, sf0001)
    assert Counter(rows_of_spark(out)) == Counter(rows_of_spark(want))


def test_log_counts_keep_late_rows_across_a_restart(spark, sf0001):
    log = Inputs(spark, sf0001).quality_log
    base = fresh_work_dir(spark, "log-stream-test")
    files = split_into_files(log, f"{base}/parts", "job_name", 3)
    src, work = f"{base}/source", f"{base}/work"
    spark.read.parquet(files[0]).write.parquet(f"{src}/0")
    jobs.stream_log_counts(spark, stream_of(spark, "quality_log", src), work)
    for i, f in enumerate(files[1:], start=1):
        spark.read.parquet(f).write.parquet(f"{src}/{i}")
    out = jobs.stream_log_counts(spark, stream_of(spark, "quality_log", src), work)
    want = (log.groupBy(F.to_date("run_time").alias("run_date"), "check_name", "check_status")
            .agg(F.count(F.lit(1)).alias("row_count")))
    assert Counter(rows_of_spark(out)) == Counter(rows_of_spark(want))
