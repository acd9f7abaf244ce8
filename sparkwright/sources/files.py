"""File sources and sinks: text folders, delimited lines, JSON lines.

Readers declare their schema up front wherever the format allows, so no
inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file in ``folder``: ``file_name``, ``value``.

    Files are split across tasks by size, so a single large file still reads
    in parallel.
    """
    return spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )


def write_text_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write one line per row of the string ``column``, one file per partition."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)


def read_delimited(
    spark: SparkSession, folder: str, schema: str, sep: str
) -> DataFrame:
    """Typed records from separated lines with no header and no quoting.

    The read is fail-fast: a line with the wrong number of fields or a value
    that does not parse stops the job instead of being skipped. Empty fields
    read as null.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write JSON lines to a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """JSON Lines files as a table. With ``schema`` the read is one pass;
    without it Spark infers the union of the fields first (an extra pass), and
    absent fields are null. Malformed lines land in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema:
        reader = reader.schema(schema)
    return reader.json(folder)


def read_libsvm(spark: SparkSession, folder: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label`` and sparse ``features`` (0-based slots).
    Passing ``num_features`` skips the pass that finds the largest index."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(folder)
