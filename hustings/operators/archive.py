"""Archive lines: parsing, validation, data-quality reports and rendering.

Input is a DataFrame of lines with a ``value`` column (the stream's view) and
optional bookkeeping columns (``msg_offset``, ``source_file``, ``line_no``,
``arrived_at``). Everything here is a projection, a filter or a partially
aggregated count, so it runs unchanged on a stream's micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import archive as A
from hustings.functions.dates import archive_minute, utc_date
from hustings.operators.partitioning import row_hash
from hustings.session import work_path


def parse_records(lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Split each line into the ten named fields, as the stream ingest sees them.

    One trailing line break is removed; missing fields are null, empty ones
    stay ''; extra fields are ignored; ``date`` is the valid day starting the
    date field (else null); ``id`` loses one stray trailing '"'.
    """
    split = lines.select(*keep, A.split_fields(A.strip_line_break(F.col(value_col))).alias("__f"))
    pieces = F.col("__f")
    cols = []
    for i, name in enumerate(A.FIELD_NAMES):
        f = A.field(pieces, i)
        if name == "date":
            f = A.post_day(f)
        elif name == "id":
            f = A.clean_post_id(f)
        cols.append(f.alias(name))
    return split.select(*keep, *cols)


def csv_records(lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """The batch reader's view: header and blank lines skipped, empty fields null."""
    line = A.strip_line_break(F.col(value_col))
    rows = lines.filter(F.col(value_col).isNotNull()).withColumn("__line", line).filter(
        ~A.is_header(F.col("__line")) & ~A.is_blank(F.col("__line")))
    rows = rows.select(*keep, A.split_fields(F.col("__line")).alias("__f"))
    pieces = F.col("__f")
    cols = []
    for i, name in enumerate(A.FIELD_NAMES):
        f = A.empty_to_null(A.field(pieces, i))
        if name == "date":
            f = A.post_day(f)
        elif name == "id":
            f = A.clean_post_id(f)
        cols.append(f.alias(name))
    return rows.select(*keep, *cols)


def storable(line_pieces: Column) -> Column:
    """A record the ingest keeps: text (field 4) and hashtags (field 7) present."""
    return A.field(line_pieces, A.TEXT_FIELD).isNotNull() & A.field(line_pieces, A.HASHTAGS_FIELD).isNotNull()


def quarantine_reason(value: Column) -> Column:
    line = A.strip_line_break(value)
    return (F.when(value.isNull(), "null")
            .when(A.is_header(line), "header")
            .when(A.is_blank(line), "blank")
            .otherwise("short"))


def split_quarantine(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with a ``reason``) -- no line vanishes."""
    pieces = A.split_fields(A.strip_line_break(F.col(value_col)))
    ok = F.coalesce(storable(pieces), F.lit(False))
    valid = lines.filter(ok)
    bad = lines.filter(~ok).withColumn("reason", quarantine_reason(F.col(value_col)))
    return valid, bad


DEFECT_KINDS = ("header", "blank", "short", "long", "bad_date", "stray_quote", "line_break", "replayed")


def defect_report(lines: DataFrame) -> DataFrame:
    """Lines per defect kind (a line counts under every kind it has); all kinds listed."""
    v = lines.filter(F.col("value").isNotNull())
    line = A.strip_line_break(F.col("value"))
    pieces = A.split_fields(line)
    n = F.size(pieces)
    header, blank = A.is_header(line), A.is_blank(line)
    flags = {
        "header": header,
        "blank": blank,
        "short": ~header & ~blank & (n < 10),
        "long": n > 10,
        "bad_date": (n >= 2) & ~header & A.post_day(A.field(pieces, 1)).isNull(),
        "stray_quote": F.coalesce(A.field(pieces, 8).endswith('"'), F.lit(False)),
        "line_break": F.col("value").endswith("\n"),
    }
    sums = v.agg(*[F.count(F.when(c, 1)).alias(k) for k, c in flags.items()])
    replayed = (v.groupBy(row_hash("source_file", "value")).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("replayed")))
    stack = ", ".join(f"'{k}', `{k}`" for k in flags)
    per_kind = sums.selectExpr(f"stack({len(flags)}, {stack}) AS (defect, lines)")
    replay_kind = replayed.select(F.lit("replayed").alias("defect"), F.col("replayed").alias("lines"))
    return per_kind.unionByName(replay_kind).select("defect", F.col("lines").cast("bigint"))


def late_arrivals(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC post day: lines, lines more than a day late, and the worst delay in hours."""
    pieces = A.split_fields(A.strip_line_break(F.col("value")))
    t = lines.select(A.post_minute(A.field(pieces, 1)).alias("post_time"), "arrived_at").filter(
        F.col("post_time").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("post_time")
    return t.groupBy(utc_date(F.col("post_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay_us > F.lit(int(late_after_hours * 3_600_000_000)), 1)).alias("late_lines"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def merged_lines(lines: DataFrame) -> DataFrame:
    """Every record line of the daily files, header lines dropped, nothing glued."""
    return lines.filter(F.col("value").isNotNull() & ~F.col("value").contains(A.HEADER)).select(
        "source_file", "line_no", A.strip_line_break(F.col("value")).alias("line"))


def with_sequence(df: DataFrame, order: Sequence[str], seq_col: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in a total order without a single-task window.

    Rows are range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (partition index in
    the high bits), and the per-partition row counts -- one row per
    partition, so bounded by the partition count -- give each partition's
    starting offset. The numbered rows are written to the shared folder first:
    range bounds are sampled anew on every run, so that counts and rows must
    come from the same one.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("__pid", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    path = work_path(df.sparkSession, "sequence")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__start"))
    return (ranged.join(F.broadcast(starts), "__pid")
            .withColumn(seq_col, F.col("__start") + F.col("__local"))
            .drop("__mid", "__pid", "__local", "__start"))


def topic_messages(lines: DataFrame) -> DataFrame:
    """Lines as unkeyed messages in file, line and offset order, numbered from 0."""
    msgs = lines.filter(F.col("value").isNotNull()).select(
        "source_file", "line_no", "msg_offset", A.strip_line_break(F.col("value")).alias("value"))
    seq = with_sequence(msgs, ["source_file", "line_no", "msg_offset"])
    return seq.select("seq", "value")


def archive_line(posts: DataFrame) -> Column:
    """The ten archive fields of a post joined by U+0001 (no header, no stray quote)."""
    vals = {
        "username": F.col("username"),
        "date": archive_minute(F.col("date")),
        "retweets": F.col("retweets").cast("string"),
        "favorites": F.col("favorites").cast("string"),
        "text": F.col("text"), "geo": F.col("geo"), "mentions": F.col("mentions"),
        "hashtags": F.col("hashtags"), "id": F.col("id"), "permalink": F.col("permalink"),
    }
    return F.concat_ws(A.FIELD_SEP, *[A.archive_field(vals[n]) for n in A.FIELD_NAMES])


def archive_rows(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ``day, line`` for dated posts, posts without a date)."""
    dated = posts.filter(F.col("date").isNotNull()).select(
        utc_date(F.col("date")).alias("day"), archive_line(posts).alias("line"))
    rejects = posts.filter(F.col("date").isNull())
    return dated, rejects


def split_glued(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Take lines apart into whole records -> (*keep, records, rest).

    Where files were joined without a line break, the next record begins right
    behind a permalink, in the same piece. A record is ten pieces whose last one
    holds ``/status/`` and the id; it ends there. Record j of a line therefore
    starts within piece 9j. ``rest`` is what follows the last whole record
    ('' if nothing). Null and blank lines and headers are left out.
    """
    line = A.strip_line_break(F.col("value"))
    pieces = lines.filter(F.col("value").isNotNull() & ~A.is_blank(line) & ~A.is_header(line)).select(
        *keep, A.split_fields(line).alias("f"))
    f, ends = F.col("f"), F.col("ends")
    n_fields = len(A.FIELD_NAMES)
    step = n_fields - 1

    def end(j: Column) -> Column:
        """Length of the permalink of record j, null where there is no record."""
        post_id = A.clean_post_id(F.get(f, j * step + A.ID_FIELD))
        mark = F.concat(F.lit("/status/"), post_id)
        place = F.instr(F.get(f, (j + 1) * step), mark)
        return F.when((post_id != "") & (place > 0), place + F.length(mark) - 1)

    def start(j: Column) -> Column:
        """The first field of record j: what its piece holds behind the record before."""
        return F.when(j == 0, F.get(f, j)).otherwise(
            F.substring(F.get(f, j * step), F.get(ends, j - 1) + 1, F.length(F.get(f, j * step))))

    most = F.floor((F.size(f) - 1) / step).cast("int")
    numbers = F.when(most > 0, F.sequence(F.lit(0), most - 1)).otherwise(F.array().cast("array<int>"))
    ended = pieces.withColumn("ends", F.transform(numbers, end))
    broken = F.array_position(F.transform(ends, lambda e: e.isNull()), F.lit(True)).cast("int")
    counted = ended.withColumn("n", F.when(broken > 0, broken - 1).otherwise(F.size(ends)))

    def record(e: Column, j: Column) -> Column:
        middle = [F.get(f, j * step + i).alias(A.FIELD_NAMES[i]) for i in range(1, A.ID_FIELD)]
        return F.struct(start(j).alias(A.FIELD_NAMES[0]), *middle, A.clean_post_id(F.get(f, j * step + A.ID_FIELD)).alias("id"),
                        F.substring(F.get(f, (j + 1) * step), F.lit(1), e).alias("permalink"))

    n = F.col("n")
    rest = F.array_join(F.concat(F.array(start(n)), F.slice(f, n * step + 2, F.size(f))), A.FIELD_SEP)
    return counted.select(*keep, F.transform(F.slice(ends, F.lit(1), n), record).alias("records"), rest.alias("rest"))


def distinct_records(split: DataFrame) -> DataFrame:
    """The ten fields of each distinct record, and how often it occurs (``copies``)."""
    return split.select(F.explode("records").alias("r")).select("r.*").groupBy(*A.FIELD_NAMES).agg(F.count(F.lit(1)).alias("copies"))


def record_lines(records: DataFrame) -> DataFrame:
    """Records as archive rows (day, line)."""
    return records.select(A.post_day(F.col("date")).alias("day"),
                          F.concat_ws(A.FIELD_SEP, *[A.archive_field(F.col(c)) for c in A.FIELD_NAMES]).alias("line"))
