"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hustings.session import work_path

#: Spark's setting that frees a query's shuffle files when it ends, not when its DataFrame is collected as garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written on the way to a result of ``stored_alone``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: computed once, cut
    off from what made it, and safe when an executor is lost. Its shuffle files
    go at once, as nothing reads them again."""
    spark = df.sparkSession
    path = work_path(spark, name)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored(make(), name)``, after which the tables that ``make`` stored on
    the way are removed. Nothing but the result may still need them."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        result = stored(make(), name)
        kept = made.pop()
    finally:
        _on_the_way.reset(outer)
        _remove(SparkSession.active(), made)
    if (around := _on_the_way.get()) is not None:
        around.append(kept)
    return result


def _remove(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
