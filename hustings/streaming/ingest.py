"""The streaming ingest: archive lines -> parsed, cleaned, scored, labelled
store rows, appended per micro-batch. The enrichment is a pure projection,
so the streaming plan has no state and no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hustings.functions import archive as A
from hustings.functions.party import PARTY_RULES
from hustings.functions.sentiment import Lexicon
from hustings.operators.archive import parse_records, split_quarantine
from hustings.operators.enrich import STORE_COLUMNS, enrich
from hustings.schemas import STORE


SALT_BUCKETS = 64


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def enriched_stream(lines: DataFrame, lexicon: Lexicon, stop_words: Sequence[str],
                    rules: Sequence[tuple[str, str]] = PARTY_RULES) -> DataFrame:
    """Store rows for a (streaming or batch) DataFrame of lines."""
    return enrich(parse_records(lines), lexicon, stop_words, rules)


def ingest_to_store(lines: DataFrame, lexicon: Lexicon, stop_words: Sequence[str], store_path: str,
                    checkpoint: str, trigger: dict | None = None, format: str = "parquet",
                    partitions: int | None = None, **options) -> StreamingQuery:
    """Append every micro-batch's store rows to the store.

    ``partitions`` spreads each micro-batch over that many tasks before the
    CPU-heavy enrichment, for sources with few partitions (a topic with one
    partition, a single file); leave it unset when the source is wide.

    With a file format the exactly-once file sink is used (readers see only
    committed batches); any other format, e.g. a Cassandra table, is written
    per batch through ``foreachBatch``.
    """
    if partitions:
        # One shuffle both spreads the CPU-heavy enrichment and clusters rows
        # by post day, so each task writes few day folders; the salt splits a
        # busy day over several ranges.
        day = A.post_day(A.field(A.split_fields(A.strip_line_break(F.col("value"))), 1))
        salt = F.pmod(F.xxhash64("msg_offset"), F.lit(SALT_BUCKETS))
        lines = lines.repartitionByRange(partitions, day, salt)
    rows = enriched_stream(lines, lexicon, stop_words).select(*STORE_COLUMNS)
    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if format in ("parquet", "orc", "json"):
        return _start(w.format(format).options(**options).partitionBy("date"), trigger).start(store_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(format).options(**options).mode("append").save()

    return _start(w.foreachBatch(write), trigger).start()


def new_rows(messages: DataFrame, stored: DataFrame, lexicon: Lexicon, stop_words: Sequence[str]) -> DataFrame:
    """Store rows, with ``partition`` and ``offset``, of the messages that ``stored`` lacks.

    Messages are parsed before they are shuffled to find repeated ones. So a
    line is split only once, and fields that the store lacks are not shuffled.
    """
    key = ["partition", "offset"]
    records = parse_records(messages.withColumn("value", F.col("value").cast("string")), keep=key)
    new = records.dropDuplicates(key).join(stored.select(*key), key, "left_anti")
    return enrich(new.withColumn("message", F.concat_ws("-", *key)), lexicon, stop_words, key_col="message", keep=key)


def ingest_messages(messages: DataFrame, lexicon: Lexicon, stop_words: Sequence[str], store_path: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each message of a partitioned topic once, however often it comes.

    ``messages`` has ``partition``, ``offset`` and ``value``, as a Kafka source
    gives them. The two numbers name a message and make its ``uuid``. Each batch
    leaves out what the store holds already. It looks only at stored offsets
    within its own range, which the files' statistics narrow down, so neither
    state nor the search grows with the store.
    """
    spark = messages.sparkSession
    schema = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()), *STORE.fields])
    spark.createDataFrame([], schema).write.mode("append").partitionBy("date").parquet(store_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            stored = batch.sparkSession.read.schema(schema).parquet(store_path).filter(F.col("offset").between(low, high))
            rows = new_rows(batch, stored, lexicon, stop_words)
            rows.select(*schema.names).hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(store_path)
        batch.unpersist()

    return _start(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def quarantine_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the lines the ingest cannot store, with their reason, as they arrive."""
    _, bad = split_quarantine(lines)
    cols = [c for c in ("msg_offset", "source_file", "line_no") if c in lines.columns]
    w = bad.select(*cols, "reason", "value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w.format("parquet"), trigger).start(path)


def upsert_rows(lines: DataFrame, lexicon: Lexicon, stop_words: Sequence[str]) -> DataFrame:
    """Store rows keyed by post id: ``uuid`` is the MD5 key of the cleaned id,
    and within the given lines the highest ``msg_offset`` wins per uuid."""
    pieces = A.split_fields(A.strip_line_break(F.col("value")))
    raw = parse_records(lines.withColumn("__post_id", A.clean_post_id(A.field(pieces, A.ID_FIELD), trim=True)),
                        keep=("msg_offset", "__post_id"))
    raw = raw.filter(F.col("__post_id").isNotNull() & (F.col("__post_id") != ""))
    rows = enrich(raw, lexicon, stop_words, key_col="__post_id", keep=("msg_offset",))
    cols = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]
    return rows.groupBy("uuid").agg(F.max_by(F.struct(*cols, "msg_offset"), "msg_offset").alias("r")).select(
        "uuid", *[F.col("r." + c).alias(c) for c in cols], F.col("r.msg_offset").alias("msg_offset"))


def upsert_store(lines: DataFrame, lexicon: Lexicon, stop_words: Sequence[str], store_path: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into a store keyed by post id.

    Each batch appends its winning rows to ``store_path/batch_id=N`` (rows
    are keyed and deterministic, so a replayed batch only repeats identical
    rows); :func:`current_store` resolves every uuid to the row with the
    highest ``msg_offset``, so replays and reruns from the start overwrite
    rather than duplicate.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch, lexicon, stop_words).write.mode("append").parquet(f"{store_path}/batch_id={batch_id}")

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(w, trigger).start()


def current_store(spark, store_path: str) -> DataFrame:
    """The keyed store: one row per uuid, the latest line winning."""
    cols = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]
    versions = spark.read.parquet(store_path)
    return versions.groupBy("uuid").agg(F.max_by(F.struct(*cols), "msg_offset").alias("r")).select(
        "uuid", *[F.col("r." + c).alias(c) for c in cols])


def compact_store(spark, store_path: str, out_path: str) -> DataFrame:
    """Write the keyed store's current view (one row per uuid, with the
    winning ``msg_offset``) into the new folder ``out_path`` as a single
    ``batch_id=0`` snapshot. Point the stream at the snapshot folder with a
    fresh checkpoint to continue from it; nothing is deleted."""
    cols = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]
    latest = spark.read.parquet(store_path).groupBy("uuid").agg(
        F.max_by(F.struct(*cols, "msg_offset"), "msg_offset").alias("r"))
    snapshot = latest.select("uuid", *[F.col("r." + c).alias(c) for c in cols + ["msg_offset"]])
    snapshot.write.mode("errorifexists").parquet(f"{out_path}/batch_id=0")
    return current_store(spark, out_path)
