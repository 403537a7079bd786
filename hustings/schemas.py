"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, FloatType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, D, TS, F, DB = StringType(), LongType(), DateType(), TimestampType(), FloatType(), DoubleType()

ARCHIVE_LINES = _schema(("msg_offset", L), ("source_file", S), ("line_no", L), ("value", S), ("arrived_at", TS))
RESULT_PAGES = _schema(("page_id", L), ("search_query", S), ("cursor", S), ("fetched_at", TS), ("body", S))
POSTS = _schema(("id", S), ("username", S), ("date", TS), ("retweets", L), ("favorites", L), ("text", S),
                ("geo", S), ("mentions", S), ("hashtags", S), ("permalink", S), ("formatted_date", S),
                ("urls", S), ("author_id", L), ("lang", S))
STORE = _schema(("uuid", S), ("date", D), ("tweet", S), ("hashtags", S), ("sentiment", F),
                ("sentiment_category", S), ("party", S))
# Posts as a live feed delivers them, and looks at their engagement counts.
LIVE_POSTS = _schema(("msg_id", L), ("arrived_at", TS), ("post_id", L), ("username", S), ("posted_at", TS),
                     ("links", ArrayType(S)), ("repost_of", L))
POST_FETCHES = _schema(("fetch_id", L), ("post_id", L), ("fetched_at", TS), ("retweets", L), ("favorites", L))
POLARITY_LEXICON = _schema(("word", S), ("kind", S), ("polarity", DB), ("factor", DB))
STOP_WORDS = _schema(("word", S))
# Parsed archive record: the ten fields, the date read to the day.
RAW = _schema(("username", S), ("date", D), ("retweets", S), ("favorites", S), ("text", S), ("geo", S),
              ("mentions", S), ("hashtags", S), ("id", S), ("permalink", S))
# Page envelope: the JSON object of a result page body.
PAGE_ENVELOPE = _schema(("min_position", S), ("has_more_items", BooleanType()), ("items_html", S),
                        ("new_latent_count", L))

TABLE_SCHEMAS = {
    "archive_lines": ARCHIVE_LINES,
    "result_pages": RESULT_PAGES,
    "collected_posts": POSTS,
    "post_store": STORE,
    "live_posts": LIVE_POSTS,
    "post_fetches": POST_FETCHES,
    "polarity_lexicon": POLARITY_LEXICON,
    "stop_words": STOP_WORDS,
}
