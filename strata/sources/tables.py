"""Reading input tables and publishing warehouse tables.

Inputs are Parquet folders or files named ``<dir>/<table>.parquet`` and are
read with their fixed schema, so filters and column pruning reach the scan.

Outputs go through :class:`TableStore`.  A table is a folder of numbered
versions; a replace writes the next version and the table's content is the
newest version whose Spark job committed (the committer's ``_SUCCESS``
marker).  A job that dies half way therefore leaves the previous version in
place, a failed quality gate simply never writes, and a plan may read the
table it is about to replace.  Older versions are never deleted by this
library: pruning them is a retention decision for whoever runs the
warehouse.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources import schemas

VERSION_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of a folder; empty when it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def write_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Write ``rows`` to the Parquet table ``folder``, replacing the partitions of ``column`` that they belong to and no others."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(folder))


class TableStore:
    """Named tables under one root folder, published by versioned replace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Rows of each table that this object has written, counted by the write itself.
        self.written: dict[tuple[str, str], int] = {}

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _all_version_numbers(self, layer: str, name: str) -> list[int]:
        return sorted(int(e[1:]) for e, d in list_dir(self.spark, self.table_dir(layer, name))
                      if d and e.startswith(VERSION_PREFIX) and e[1:].isdigit())

    def current_path(self, layer: str, name: str) -> str | None:
        """The newest version whose write committed, checking newest first."""
        tdir = self.table_dir(layer, name)
        for number in reversed(self._all_version_numbers(layer, name)):
            path = f"{tdir}/{VERSION_PREFIX}{number:08d}"
            if path_exists(self.spark, f"{path}/{COMMIT_MARKER}"):
                return path
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> str:
        """Publish ``df`` as the new content of ``layer.name``; returns the version folder."""
        numbers = self._all_version_numbers(layer, name)
        nxt = (numbers[-1] + 1) if numbers else 1
        path = f"{self.table_dir(layer, name)}/{VERSION_PREFIX}{nxt:08d}"
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[layer, name] = seen.get["rows"]
        return path

    def append(self, df: DataFrame, layer: str, name: str) -> str:
        """Add ``df``'s rows to the current version of ``layer.name`` (created if missing)."""
        path = self.current_path(layer, name)
        if path is None:
            return self.replace(df, layer, name)
        df.write.mode("append").parquet(path)
        self.written.pop((layer, name), None)
        return path

    def replace_if_rows(self, df: DataFrame, layer: str, name: str) -> bool:
        """Replace only when ``df`` has a row; an empty result keeps the old table."""
        if df.isEmpty():
            return False
        self.replace(df, layer, name)
        return True


def align_by_name(target_columns: list[str], target_types: dict, rows: DataFrame,
                  defaults: dict | None = None) -> DataFrame:
    """Reorder ``rows`` to ``target_columns``; absent columns become NULL or a default.

    A column of ``rows`` that the target lacks is an error, raised before any
    write, so an append never silently drops data.
    """
    unknown = [c for c in rows.columns if c not in target_columns]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    defaults = defaults or {}
    cols = []
    for c in target_columns:
        if c in rows.columns:
            cols.append(F.col(c).cast(target_types[c]).alias(c))
        elif c in defaults:
            cols.append(F.lit(defaults[c]).cast(target_types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(target_types[c]).alias(c))
    return rows.select(*cols)


def append_by_name(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """``target`` followed by ``rows`` matched to it by column name (a bag union)."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return target.unionByName(align_by_name(target.columns, types, rows, defaults))
