"""Archive files and the line stream: readers and writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from hustings.functions.archive import FIELD_SEP, HEADER, clean_post_id, post_day
from hustings.schemas import RAW


def read_archive(spark: SparkSession, paths: str | Sequence[str], header: bool = True) -> DataFrame:
    """Read delimited archive files with the fixed ten-column schema.

    Quoting is off, so a text starting with '"' is read literally; empty
    fields become null. Files written by :func:`write_archive` carry no header:
    read them with ``header=False`` or each file's first record is lost.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in RAW.fields])
    df = (spark.read.schema(text_schema)
          .option("sep", FIELD_SEP).option("quote", "").option("escape", "")
          .option("header", str(header).lower()).option("mode", "PERMISSIVE")
          .csv(list(paths) if not isinstance(paths, str) else paths))
    return df.withColumn("date", post_day(F.col("date"))).withColumn("id", clean_post_id(F.col("id")))


def merge_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read daily archive files as lines and drop every line containing the header.

    Reading every file directly (instead of gluing files end to end) never
    joins one file's last record to the next file's first.
    """
    lines = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    return lines.filter(~F.col("value").contains(HEADER))


def write_lines(df: DataFrame, path: str, line_col: str = "line", partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    """Write one text line per row (optionally one folder per partition value).

    With ``partition_by`` the rows are first rebalanced on those columns:
    each value's rows go to few tasks (few files per folder) while adaptive
    execution splits a value holding a large share of the rows (a busy day)
    over several tasks instead of one.
    """
    df = df.select(*partition_by, line_col)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_archive(posts_lines: DataFrame, path: str) -> None:
    """Write ``day, line`` rows as one folder of text files per post day."""
    write_lines(posts_lines, path, partition_by=("day",))


def publish_lines(messages: DataFrame, format: str = "parquet", path: str | None = None, **options) -> None:
    """Publish messages (``value`` and optional ordering columns) onto a stream.

    ``format='kafka'`` writes unkeyed records to the topic named in the
    options; any file format writes into a watched folder that a file stream
    source picks up.
    """
    w = messages.write.format(format).options(**options)
    if format == "kafka":
        w.save()
    else:
        w.mode("append").save(path)


def topic_lines(messages: DataFrame) -> DataFrame:
    """A topic's messages as archive lines: ``value``, ``msg_offset``, ``arrived_at``.

    Offsets repeat across partitions. ``msg_offset`` is the offset with the
    partition in its lowest 16 bits, so that no two messages share one, and of
    several copies of a post the same one always counts.
    """
    position = F.shiftleft("offset", 16).bitwiseOR(F.col("partition").cast("long"))
    return messages.select(F.col("value").cast("string").alias("value"), position.alias("msg_offset"), F.col("timestamp").alias("arrived_at"))


def read_line_stream(spark: SparkSession, format: str = "kafka", path: str | None = None,
                     schema=None, **options) -> DataFrame:
    """Subscribe to archive lines as a stream.

    From Kafka the message value is decoded as text and its place in the topic
    kept as ``msg_offset`` (see :func:`topic_lines`); from a folder the files' own columns are read with the
    given schema (for Parquet files of archive lines: ``msg_offset,
    source_file, line_no, value, arrived_at``).
    """
    reader = spark.readStream.format(format).options(**options)
    if format == "kafka":
        return topic_lines(reader.option("startingOffsets", options.get("startingOffsets", "earliest")).load())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
