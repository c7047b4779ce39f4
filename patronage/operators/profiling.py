"""Load-time sanity checks: column profiles and repeatable previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_type_name(dt: T.DataType) -> str:
    """A column type in lower-case SQL form; both timestamp kinds read ``timestamp``."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString().lower()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, non-null count and row count.

    All counts come from a single aggregation pass; the one result row is then
    turned into one row per column.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(sql_type_name(f.dataType)).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with their 1-based ``rank``.

    Without ``order_by`` rows are sorted by every column ascending, nulls first,
    which determines the result completely.  Plans as a distributed top-k.
    """
    order = order_by or [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
