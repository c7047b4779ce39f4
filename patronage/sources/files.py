"""File sources and sinks: delivered CSV files, Parquet datasets and output listings.

CSV conventions follow the standard dialect (RFC 4180): fields are quoted with
``"`` and a quote inside a field is doubled.  Spark's default CSV escape is a
backslash, which mis-splits such files, so every reader and writer here sets
``escape='"'``.  Writers also keep leading and trailing spaces, which Spark's
CSV writer trims by default.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIALECT = {"quote": '"', "escape": '"'}

# Text that type inference takes for an integer and for a decimal number.
INTEGER = "^[+-]?[0-9]+\\z"
DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Intermediate tables written by the jobs live below it, so every executor sees
    them and they survive the loss of any one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for intermediates")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder."""
    return f"{shared_folder(spark)}/patronage-{name}-{uuid.uuid4().hex[:12]}"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    header: bool = True,
    infer: bool = False,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    multiline: bool = False,
    fail_fast: bool = False,
    null_value: str | None = None,
    broken: str | None = None,
) -> DataFrame:
    """Read delivered CSV files.

    * Without ``schema`` or ``infer`` every column is text, named from the header.
    * ``infer=True`` makes a column int if every value is an integer in range,
      double if every value is a decimal number, else text; so dates, and columns
      without a value, are text.  It takes a pass over the files of its own.
    * ``schema`` gives the types explicitly; with ``fail_fast`` a value that does
      not fit its type fails the read.
    * ``multiline`` must be set when quoted fields may contain line breaks; such
      files cannot be split, so each file is read by one task.

    * ``broken`` names a further text column for records with too many or too
      few fields: it holds the whole record, and is null for all others.

    Empty fields, quoted or not, read as null.  A path that matches nothing
    raises ``PATH_NOT_FOUND``.
    """
    reader = spark.read.options(**_DIALECT).option("header", header).option("sep", sep)
    reader = reader.option("multiLine", multiline)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    if schema is None:
        text = reader.csv(path)
        schema = _inferred(text) if infer else text.schema
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if broken is not None:
        schema = T.StructType([*schema.fields, T.StructField(broken, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", broken)
    return reader.schema(schema).csv(path)


def _inferred(text: DataFrame) -> T.StructType:
    """Column types that fit all values, counted in one pass."""

    def fits(name: str, pattern: str, type_: str) -> Column:
        c = F.col(f"`{name}`")
        return F.bool_and(F.when(c.isNotNull(), c.rlike(pattern) & c.try_cast(type_).isNotNull()))

    checks = [f for c in text.columns for f in (fits(c, INTEGER, "int"), fits(c, DECIMAL, "double"))]
    found = text.agg(*(check.alias(str(i)) for i, check in enumerate(checks))).first()
    kinds = [
        T.IntegerType() if whole else T.DoubleType() if decimal else T.StringType()
        for whole, decimal in zip(found[::2], found[1::2])
    ]
    return T.StructType([T.StructField(c, kind, True) for c, kind in zip(text.columns, kinds)])


def resolve_first_match(spark: SparkSession, pattern: str) -> str:
    """The first file (by name) matching an exact or wildcard path; raises if none match.

    Only file names travel to the driver, never data.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .load(pattern)
            .select("path")
            .where(~F.regexp_extract("path", "([^/]*)$", 1).rlike("^[_.]"))
            .agg(F.min("path").alias("path"))
            .first()
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no file matches {pattern}") from exc
        raise
    if listing is None or listing["path"] is None:
        raise FileNotFoundError(f"no file matches {pattern}")
    return listing["path"]


def read_csv_tagged(spark: SparkSession, pattern: str, *, tag: str = "source_file", **options) -> DataFrame:
    """Read every CSV file matching ``pattern`` and tag each row with its file name.

    A pattern that matches nothing raises instead of giving an empty result.
    """
    df = read_csv(spark, pattern, **options)
    # the name comes percent-encoded; a plus sign is itself, not a space
    return df.withColumn(tag, F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))))


# The valid UTF-8 sequences of more than one byte, each byte read as one character.
_SEQUENCE = (
    "[\\xC2-\\xDF][\\x80-\\xBF]|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2}"
)


def read_csv_lenient_utf8(
    spark: SparkSession, path: str, *, sep: str = ",", fail_fast: bool = False, broken: str | None = None
) -> DataFrame:
    """Read header CSV files as UTF-8, dropping invalid byte sequences.

    A UTF-8 decoder turns invalid bytes into U+FFFD, which cannot then be told
    apart from a genuine U+FFFD.  So the files are read with one character for
    each byte, bytes outside valid sequences are removed, and the rest is
    decoded.  Every column is text; empty fields read as null.  Records with
    more fields than the header lose the rest and shorter ones are filled with
    nulls, unless ``fail_fast`` makes either fail the read; ``broken`` names a
    further column that holds such records whole.
    """
    reader = spark.read.options(**_DIALECT, encoding="ISO-8859-1", header=True, multiLine=True, sep=sep)
    found = reader.csv(path)
    if fail_fast:
        # without column pruning, as it would hide fields that the query doesn't use
        found = reader.options(mode="FAILFAST").schema(found.schema).csv(path)
    elif broken is not None:
        fields = [*found.schema.fields, T.StructField(broken, T.StringType())]
        found = reader.options(columnNameOfCorruptRecord=broken).schema(T.StructType(fields)).csv(path)
    columns = []
    for name in found.columns:
        valid = F.regexp_replace(F.col(f"`{name}`"), f"({_SEQUENCE})|[\\x80-\\xFF]", "$1")
        text = F.decode(F.encode(valid, "ISO-8859-1"), "UTF-8")
        columns.append(F.when(text != "", text).alias(name.encode("latin-1").decode("utf-8", "ignore")))
    return found.select(*columns)


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, *, header: bool = True, single_file: bool = False, **options) -> None:
    """Write CSV, replacing earlier output; ``options`` are further ones of Spark's CSV writer.

    ``single_file`` shuffles the finished rows into one partition so exactly one
    part file is written; the computation before it keeps its parallelism.
    """
    if single_file:
        df = df.repartition(1)
    (
        df.write.mode("overwrite")
        .options(**_DIALECT)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**options)
        .csv(path)
    )


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of the dataset written under ``folder``, with their sizes in bytes.

    Success markers, checksums and other hidden files (names starting with ``_``
    or ``.``) are skipped.  Files in ``key=value`` partition folders belong to
    the dataset and are listed too.  The listing is Spark's own file index, so
    folders with many files are listed in parallel.
    """
    prefix = folder.rstrip("/")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", False)
        .load(prefix)
        .select("path", "length")
        .where(~F.regexp_extract("path", "([^/]*)$", 1).rlike("^[_.]"))
    )


def audit_part_files(spark: SparkSession, folders: list[str], times: int = 4) -> DataFrame:
    """Header CSV part files that are empty, or have over ``times`` as many rows as is typical in their folder.

    ``typical_rows`` is the lower median over the folder's part files that have
    rows, null if none has.  Files whose names start with ``_`` or ``.`` are no
    part files.  Line breaks in quoted fields don't end a row.
    """
    path = F.col("_metadata.file_path").alias("path")
    listed = spark.read.format("binaryFile").load(folders).select(path, "length")
    counts = read_csv(spark, folders, multiline=True).select(path).groupBy("path").agg(F.count("*").alias("rows"))
    parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    found = listed.join(counts, "path", "left").select(
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("file"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "length",
    )
    found = found.where(~F.col("file").rlike("^[_.]")).checkpoint()
    typical = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN rows > 0 THEN rows END)").cast("long")
    usual = found.groupBy("folder").agg(typical.alias("typical_rows"), F.count("*").alias("files"))
    issue = F.when(F.col("rows") == 0, "empty").when(F.col("rows") > times * F.col("typical_rows"), "large")
    audited = found.join(usual, "folder").withColumn("issue", issue).where("issue IS NOT NULL")
    return audited.select("folder", "file", "issue", "rows", "typical_rows", "files", "length")
