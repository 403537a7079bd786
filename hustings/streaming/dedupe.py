"""Pass each post through the stream once, dropping replayed copies by id.

Lines are aggregated by post id. Beside its first line, the state holds the
times of the first and the last micro-batch with the id: while they are equal,
the id is new. The first micro-batch that holds an id therefore emits its line
with the lowest ``msg_offset``; later copies emit nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.functions import archive as A

OUTPUT_SCHEMA = "id string, msg_offset bigint, source_file string"


def post_ids(lines: DataFrame) -> DataFrame:
    """(id, msg_offset, source_file) for lines with a non-empty cleaned id.

    ``source_file`` is null for lines that come without it, as those of a topic do.
    """
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", F.lit(None).cast("string"))
    pieces = A.split_fields(A.strip_line_break(F.col("value")))
    ids = lines.select(A.clean_post_id(A.field(pieces, A.ID_FIELD), trim=True).alias("id"),
                       "msg_offset", "source_file")
    return ids.filter(F.col("id").isNotNull() & (F.col("id") != ""))


def first_seen_by_id(lines: DataFrame) -> DataFrame:
    """The stream of lines reduced to each post id's first line (stateful, in update mode)."""
    seen = post_ids(lines).withColumn("batch", F.current_timestamp()).groupBy("id").agg(
        F.min(F.struct("msg_offset", "source_file")).alias("first"), F.min("batch").alias("begun"), F.max("batch").alias("latest"))
    return seen.filter("begun = latest").select("id", "first.msg_offset", "first.source_file")


def dedupe_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the de-duplicating stream into a Parquet folder with a checkpoint.

    Only the first micro-batch after a start can be one that was written
    before, in whole or in part: it leaves out the ids that the folder has.
    """
    lines.sparkSession.createDataFrame([], OUTPUT_SCHEMA).write.mode("append").parquet(path)
    started = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not started:
            written = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(path).select("id")
            batch = batch.join(written, "id", "left_anti")
        batch.write.mode("append").parquet(path)
        started.append(batch_id)

    return (first_seen_by_id(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())
