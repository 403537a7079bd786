"""Running aggregates over the line stream.

Counts are kept in Spark's state store and emitted in ``update`` mode:
after every micro-batch only the keys that changed are written, as one
folder per batch id. :func:`read_current` resolves each key to its value
from the latest batch that touched it, which is the running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.functions import archive as A
from hustings.functions.party import label_party
from hustings.functions.text import split_tags
from hustings.operators.archive import storable


def storable_records(lines: DataFrame) -> DataFrame:
    """Lines the ingest stores (text and hashtags present), with parsed pieces."""
    pieces = A.split_fields(A.strip_line_break(F.col("value")))
    return lines.select("*", pieces.alias("__f")).filter(F.coalesce(storable(F.col("__f")), F.lit(False)))


def running_hashtag_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased tag (an empty tag field counts as '')."""
    tags = storable_records(lines).select(
        F.explode(split_tags(F.lower(A.field(F.col("__f"), A.HASHTAGS_FIELD)))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def running_party_volume(lines: DataFrame) -> DataFrame:
    """Lines per (post day, party) for labelled lines; late lines update old days."""
    rec = storable_records(lines).select(
        A.post_day(A.field(F.col("__f"), 1)).alias("date"),
        label_party(F.lower(A.field(F.col("__f"), A.HASHTAGS_FIELD))).alias("party"))
    return rec.filter(F.col("party") != "None").groupBy("date", "party").agg(F.count(F.lit(1)).alias("count"))


def windowed_tag_trends(lines: DataFrame, window: str = "1 hour", lateness: str = "6 hours") -> DataFrame:
    """Tag counts per event-time window of post time.

    A watermark of ``lateness`` behind the latest post time seen closes
    windows: their state is dropped, and lines for them that come later still
    are left out by design. Written in update mode, open windows show too.
    """
    rec = storable_records(lines).select(
        A.post_minute(A.field(F.col("__f"), 1)).alias("post_time"),
        F.explode(split_tags(F.lower(A.field(F.col("__f"), A.HASHTAGS_FIELD)))).alias("hashtag"))
    rec = rec.filter(F.col("post_time").isNotNull() & (F.col("hashtag") != ""))
    counts = rec.withWatermark("post_time", lateness).groupBy(
        F.window("post_time", window).alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "hashtag", "count")


def write_changes(counts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit changed keys after every micro-batch into ``path/batch_id=N``.

    Each batch's rows are a deterministic function of the checkpointed
    state, so a replayed batch appends the same rows again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # append: a batch replayed after a failure only repeats identical rows,
        # which read_current resolves; nothing earlier is deleted
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())


def read_current(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest value of every key across the per-batch change folders."""
    changes = spark.read.parquet(path)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v." + v).alias(v) for v in values])
