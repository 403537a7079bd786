"""Parsing of archive lines.

An archive line holds ten fields joined by U+0001, in the order of
``FIELD_NAMES``. Daily archive files start with a ``;``-separated header line,
which therefore parses as a single field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive's field separator and its header line (written with ';').
FIELD_SEP = "\x01"
HEADER = "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"
# The ten archive fields, in file order.
FIELD_NAMES = ["username", "date", "retweets", "favorites", "text",
               "geo", "mentions", "hashtags", "id", "permalink"]
TEXT_FIELD = 4
HASHTAGS_FIELD = 7
ID_FIELD = 8


def strip_line_break(value: Column) -> Column:
    """Remove one trailing line break (``\\n`` or ``\\r\\n``) from a line."""
    return F.regexp_replace(value, r"\r?\n\z", "")


def split_fields(line: Column) -> Column:
    """Split a line (already without its line break) into its pieces."""
    return F.split(line, FIELD_SEP, -1)


def field(pieces: Column, i: int) -> Column:
    """Field ``i`` (from 0); null when the line has fewer pieces."""
    return F.get(pieces, F.lit(i))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def post_day(date_field: Column) -> Column:
    """The valid ``yyyy-MM-dd`` that starts the date field, else null.

    The date must be followed by the end of the field or a space; impossible
    dates such as 2019-02-30 give null instead of failing the job.
    """
    head = F.regexp_extract(date_field, r"^(\d{4}-\d{2}-\d{2})(?: |\z)", 1)
    return F.try_to_date(F.when(head != "", head), "yyyy-MM-dd")


def post_minute(date_field: Column) -> Column:
    """The date field read as ``yyyy-MM-dd HH:mm`` (UTC) when exactly that form."""
    ok = date_field.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z")
    return F.try_to_timestamp(F.when(ok, date_field), F.lit("yyyy-MM-dd HH:mm"))


def clean_post_id(id_field: Column, trim: bool = False) -> Column:
    """The id field with one trailing stray ``"`` removed (optionally trimmed first)."""
    c = F.regexp_replace(id_field, r"^\s+|\s+\z", "") if trim else id_field
    return F.regexp_replace(c, r'"\z', "")


def is_header(line: Column) -> Column:
    return line == F.lit(HEADER)


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(r"^\s*\z")


def archive_field(c: Column) -> Column:
    """Render one value as an archive field: null as '', and U+0001, CR and LF
    inside the value each replaced by one space so the line stays splittable."""
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), "[\u0001\r\n]", " ")
