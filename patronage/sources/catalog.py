"""Typed tables: Spark catalog tables and JDBC database tables.

A load first conforms the incoming rows to the table's types and computes, per
row, why the table would refuse it.  Validity is therefore decided before any
row is written: ``on_error="skip"`` appends every valid row and returns the
refused ones, ``on_error="abort"`` writes nothing at all when a row is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableDef:
    """A target table: its name in DDL order and its column types as SQL text."""

    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


class LoadRefused(Exception):
    """Raised by an all-or-nothing load when at least one row is refused."""

    def __init__(self, message: str, rejects: DataFrame):
        super().__init__(message)
        self.rejects = rejects


def ensure_table(
    spark: SparkSession,
    name: str,
    table: TableDef,
    *,
    location: str | None = None,
    partitioned_by: list[str] | None = None,
) -> None:
    """Create the catalog table if it does not exist; never touches an existing one."""
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl()}) USING parquet"
    if partitioned_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partitioned_by) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def align_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position: source column *i* becomes ``names[i]``."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.toDF(*names)


def append(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by position.

    Nothing is deduplicated: running the same append twice stores the rows twice.
    """
    df.write.insertInto(name, overwrite=False)


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name and ignoring order."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name, overwrite=False)


def load(
    conformed: DataFrame,
    name: str,
    *,
    on_error: str = "skip",
    reason_column: str = "reject_reason",
    columns: list[str] | None = None,
) -> DataFrame:
    """Load conformed rows into ``name`` and return the refused rows.

    ``conformed`` holds the table's columns in order plus ``reason_column``, which
    is null for rows the table accepts; with ``columns`` it may hold others, which
    stay with the refused rows.  With ``on_error="abort"`` any refused
    row raises :class:`LoadRefused` before a single row is written; the
    conformed rows are checkpointed first, so the check and the append read one
    saved copy instead of converting the input twice.
    """
    if on_error not in ("skip", "abort"):
        raise ValueError("on_error must be 'skip' or 'abort'")
    if on_error == "abort":
        conformed = conformed.checkpoint(eager=True)
    target = columns or [c for c in conformed.columns if c != reason_column]
    rejects = conformed.where(F.col(reason_column).isNotNull())
    if on_error == "abort":
        first = rejects.select(reason_column).limit(1).collect()
        if first:
            raise LoadRefused(f"load into {name} refused a row: {first[0][0]}", rejects)
    append(conformed.where(F.col(reason_column).isNull()).select(*target), name)
    return rejects


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table back."""
    return spark.table(name)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    *,
    batch_size: int = 1000,
    max_connections: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Append rows into the named columns of a database table, creating it if absent.

    Rows are sent ``batch_size`` at a time from every partition in parallel; each
    partition commits on its own.  ``max_connections`` caps how many partitions
    write at once (Spark coalesces down to it), protecting the database.
    """
    props = {"batchsize": str(batch_size)}
    if max_connections:
        props["numPartitions"] = str(max_connections)
    props.update(properties or {})
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a database table back; with ``schema`` the columns are cast to its types.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    bounds, the read is split into ``num_partitions`` range queries run in
    parallel instead of one query in one task.  ``predicates`` are conditions in
    the database's SQL, each read in a task of its own; every row must meet one.
    """
    props = {"preferTimestampNTZ": "true"}
    props.update(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if schema is not None:
        lookup = {c.upper(): c for c in df.columns}
        df = df.select(*[F.col(lookup.get(f.name.upper(), f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
