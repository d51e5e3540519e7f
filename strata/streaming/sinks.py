"""Idempotent micro-batch sinks.

Structured Streaming replays the last micro-batch after a restart if its
commit was not recorded.  Each batch is therefore written to its own folder
named by batch id, and a batch that already committed is left alone, so a
replayed batch is not written twice.  A batch that stopped half way is written
again beside its unfinished folder, which readers pass over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import COMMIT_MARKER, list_dir, path_exists

BATCH_PREFIX = "batch_"


def write_batch_once(df: DataFrame, folder: str, batch_id: int,
                     partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``folder/batch_<id>`` unless that batch already committed."""
    target = f"{folder.rstrip('/')}/{BATCH_PREFIX}{batch_id:010d}"
    attempt = 0
    while path_exists(df.sparkSession, path := f"{target}_{attempt}" if attempt else target):
        if path_exists(df.sparkSession, f"{path}/{COMMIT_MARKER}"):
            return False
        attempt += 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def committed_batches(spark: SparkSession, folder: str) -> list[str]:
    return sorted(f"{folder.rstrip('/')}/{name}" for name, is_dir in list_dir(spark, folder)
                  if is_dir and name.startswith(BATCH_PREFIX)
                  and path_exists(spark, f"{folder.rstrip('/')}/{name}/{COMMIT_MARKER}"))


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The union of every committed batch folder (empty with ``schema`` when none)."""
    paths = committed_batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
