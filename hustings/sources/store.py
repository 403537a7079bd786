"""The enriched post store and the dashboard's report files.

The store is any Spark data source: Parquet by default, or a connector such
as Cassandra (``format='org.apache.spark.sql.cassandra'`` with ``keyspace``
and ``table`` options) -- the same description serves writers and readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.schemas import STORE
from hustings.session import run_id

STORE_ORDER = ["uuid", "date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]


FILE_FORMATS = ("parquet", "orc", "json", "csv")
# File stores are partitioned by post day, so date-bounded reports prune folders.
PARTITION_BY = ("date",)


def append_to_store(enriched: DataFrame, path: str | None = None, format: str = "parquet",
                    partition_by: tuple[str, ...] = PARTITION_BY, **options) -> None:
    """Append a batch of enriched rows to the store."""
    partitioned = format in FILE_FORMATS and bool(partition_by)
    if partitioned:
        # few tasks per day (few files per folder); adaptive execution splits a busy day
        enriched = enriched.hint("rebalance", *partition_by)
    w = enriched.write.format(format).options(**options).mode("append")
    if partitioned:
        w = w.partitionBy(*partition_by)
    w.save(path) if path is not None else w.save()


def replace_store(store: DataFrame, path: str, format: str = "parquet", **options) -> None:
    """Write a new full version of the store (for updates and de-duplication).

    ``path`` must be a new folder; callers switch readers to it once written,
    so a failed rewrite never leaves a half-written store behind and no
    earlier version is deleted.
    """
    store = store.select(*STORE_ORDER)
    if format in FILE_FORMATS:
        store = store.hint("rebalance", *PARTITION_BY)
    w = store.write.format(format).options(**options).mode("errorifexists")
    if format in FILE_FORMATS:
        w = w.partitionBy(*PARTITION_BY)
    w.save(path)


def read_store(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Scan the whole store with its declared schema."""
    r = spark.read.format(format).options(**options)
    if format in FILE_FORMATS:
        r = r.schema(STORE)
    df = r.load(path) if path is not None else r.load()
    return df.select(*STORE_ORDER)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a new version of the report kept at ``path``: CSV with a header.

    :func:`read_report` gives the newest version only, so a refresh replaces the
    report for its readers, and nobody meets a half-written one. One file is
    right for aggregated reports of a few thousand rows; longer ones take
    ``single_file=False`` and keep their order over the files' names.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.option("header", "true").csv(f"{path}/run={run_id()}")


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest version of the report kept at ``path``."""
    newest = spark.read.format("binaryFile").load(path).agg(F.max("run")).first()[0]
    return spark.read.schema(schema).option("header", "true").csv(f"{path}/run={newest}")
