"""Stream sources with declared schemas.

Message-log records carry ``key``, ``value`` (bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``. The same columns come from a
Kafka subscription (``kafka_records``) or from Parquet files of records
landing in a folder (``file_records``), so every downstream job runs on
either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def file_records(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records from Parquet files arriving in ``folder`` (matching
    ``file_glob``), each file read once; progress lives in the query's
    checkpoint."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_records(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """Records of ``topics`` from a Kafka cluster, from ``starting_offsets``.

    Needs the Kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (``value``); for demonstrations only, as
    the socket source cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def text_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1, schema: str | None = None
) -> DataFrame:
    """Lines of text files arriving in ``folder`` (partition folders such as
    ``file_name=...`` become columns, of the types in ``schema`` or else as their
    values look); by default one new file per batch.
    Only a line feed ends a line, so carriage returns stay in the text."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if schema:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
