"""Where a job's inputs come from and what its run day is.

Each job takes ``(spark, data_dir)``: the folder holding the warehouse's
stored tables as ``<name>.parquet``.  A job's run day ("today") is an
explicit argument; when it is omitted, it is the newest day of the data the
job reads, so a rerun over the same tables gives the same answer:

* snapshots: the latest ``snapshot_date``;
* history: the day after the newest version start (the day a next merge
  would run);
* pages: the UTC date of the latest fetch;
* quality log: the UTC date of the latest check.

Only that single scalar reaches the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.session import fresh_work_dir
from strata.sources.tables import TableStore, read_input


class Inputs:
    """Lazy readers of the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def snapshots(self) -> DataFrame:
        return self.table("release_snapshots")

    @property
    def history(self) -> DataFrame:
        return self.table("release_history")

    @property
    def pages(self) -> DataFrame:
        return self.table("release_pages")

    @property
    def film_dim(self) -> DataFrame:
        return self.table("film_dim_prior")

    @property
    def actor_keys(self) -> DataFrame:
        return self.table("actor_keys")

    @property
    def quality_log(self) -> DataFrame:
        return self.table("quality_log")

    @property
    def job_schedule(self) -> DataFrame:
        return self.table("job_schedule")

    @property
    def merge_rules(self) -> DataFrame:
        return self.table("merge_rules")

    @property
    def view_specs(self) -> DataFrame:
        return self.table("view_specs")

    def snapshot_run_day(self) -> _dt.date:
        return _scalar(self.snapshots.agg(F.max("snapshot_date")))

    def history_run_day(self) -> _dt.date:
        return _scalar(self.history.agg(F.date_add(F.max("valid_from_uda"), 1)))

    def pages_run_day(self) -> _dt.date:
        return _scalar(self.pages.agg(utc_date(F.max("fetched_at"))))

    def quality_run_day(self) -> _dt.date:
        return _scalar(self.quality_log.agg(utc_date(F.max("run_time"))))


def _scalar(df: DataFrame):
    value = df.first()[0]
    if value is None:
        raise ValueError("cannot derive a run day from an empty table")
    return value


def carried(store: TableStore, layer: str, name: str, first: DataFrame) -> DataFrame:
    """The table as an earlier run left it in ``store``, or ``first`` where none has."""
    return store.read(layer, name) if store.exists(layer, name) else first


def work_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table store in the shared folder, for one run's outputs."""
    return TableStore(spark, fresh_work_dir(spark, label))
