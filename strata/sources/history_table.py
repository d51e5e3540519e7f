"""A stored Type 2 history: one Parquet table, partitioned by the day of the merge that wrote a row.

A closed version never changes again, so a merge writes the rows that are current after it and those that it closed.  The history is
then what the newest day left current and what every day closed.  A day's partition appears as a whole when its write commits, so a
restart goes on after the newest day, and a day that stopped half way is simply written again.  One writer is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import path_exists, write_partitions

DAY = "merged_on"


class HistoryTable:
    """The history under ``folder``, with the columns of ``schema`` and its current flag ``flag``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, flag: str):
        self.spark, self.folder, self.schema, self.flag = spark, folder.rstrip("/"), schema, flag

    def rows(self) -> DataFrame:
        """What every merge wrote, with its day in ``merged_on``."""
        schema = T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType())])
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def last_day(self) -> _dt.date | None:
        """The day of the newest merge, or None before the first."""
        return self.rows().agg(F.max(DAY)).first()[0]

    def read(self, day: _dt.date | None = None) -> DataFrame | None:
        """The whole history after the merge of ``day``, by default the newest; None before the first merge."""
        day = day or self.last_day()
        if day is None:
            return None
        closed = ~F.coalesce(F.col(self.flag), F.lit(False))
        return self.rows().where((F.col(DAY) == F.lit(day)) | (F.col(DAY) < F.lit(day)) & closed).select(*self.schema.names)

    def add(self, rows: DataFrame, day: _dt.date) -> None:
        """Write what the merge of ``day`` leaves current and what it closed, in place of an earlier write of that day.

        The first write also brings the versions closed earlier.
        """
        write_partitions(rows.select(*self.schema.names, F.lit(day).alias(DAY)), self.folder, DAY)
