"""Column profiles of a table: longest rendered value and a display width."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WIDTH = 50
PADDING = 2


def column_length_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, in table order: ``column_name``, ``max_length``
    (longest non-NULL value rendered as text, in code points; 0 when all are
    NULL) and ``width`` = min(max(max_length, len(column_name)) + 2, 50).

    One aggregation computes every column's maximum in a single pass; the
    one-row result is then unpivoted to one row per column.
    """
    lengths = df.agg(*[F.coalesce(F.max(F.length(F.col(c).cast("string"))), F.lit(0))
                       .cast("int").alias(f"_{i}") for i, c in enumerate(df.columns)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(f"_{i}").alias("max_length"))
        for i, c in enumerate(df.columns)]))
    width = F.least(F.greatest(F.col("max_length"), F.length("column_name")) + PADDING,
                    F.lit(MAX_WIDTH)).cast("int")
    return (lengths.select(stacked)
            .select("ordinal", "column_name", "max_length", width.alias("width"))
            .orderBy("ordinal").drop("ordinal"))
