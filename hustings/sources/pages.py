"""Stored search-result pages -> one row per post element.

A page body is JSON ``{min_position, has_more_items, items_html, ...}``.
Decoding the JSON and every field rule (counts, times, text clean-up,
entities lists) are Spark expressions; only walking the HTML fragment needs
Python, because HTML is not XML (unclosed and void elements) and regular
expressions cannot follow nested elements. That walk runs in
``mapInArrow`` over Arrow batches of pages, emits raw strings only, and
keeps no state across pages, so it scales with the number of pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import post_timestamps
from hustings.functions.text import extract_hashtags, extract_mentions, extract_urls, normalize_post_text
from hustings.operators.partitioning import spread
from hustings.schemas import PAGE_ENVELOPE

# Base of the permalink; the page gives the path.
PERMALINK_BASE = "https://social.example"

_VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                   "source", "track", "wbr"})
_RAW_FIELDS = ["pos", "tweet_id", "permalink_path", "username", "author_id", "text", "retweets", "favorites",
               "time", "geo", "urls"]
RAW_SCHEMA = pa.schema([("page_id", pa.int64()), ("pos", pa.int32())] +
                       [(n, pa.string()) for n in _RAW_FIELDS[1:-1]] + [("urls", pa.list_(pa.string()))])


class _PostWalker(HTMLParser):
    """Collects the raw fields of every non-withheld ``div.js-stream-tweet``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, frozenset[str]]] = []
        self.posts: list[dict] = []
        self.post: dict | None = None
        self.post_depth = -1
        self.withheld_depth = -1
        self.capture: list[tuple[int, str]] = []  # (depth, field) collecting text
        self.outer: list[tuple] = []  # posts around the current one, with their depth and capture

    def _classes(self, attrs) -> frozenset[str]:
        for k, v in attrs:
            if k == "class" and v:
                return frozenset(v.split())
        return frozenset()

    def handle_starttag(self, tag, attrs):
        classes = self._classes(attrs)
        a = dict(attrs)
        if tag not in _VOID:
            self.stack.append((tag, classes))
        depth = len(self.stack)
        if "withheld-tweet" in classes and self.withheld_depth < 0 and tag not in _VOID:
            self.withheld_depth = depth
        if self.withheld_depth >= 0:
            return
        if tag == "div" and "js-stream-tweet" in classes:
            self.outer.append((self.post, self.post_depth, self.capture))
            self.post = {"tweet_id": a.get("data-tweet-id"), "permalink_path": a.get("data-permalink-path"),
                         "username": None, "author_id": None, "text": None, "retweets": None,
                         "favorites": None, "time": None, "geo": None, "urls": []}
            self.post_depth, self.capture = depth, []
            self.posts.append(self.post)
            return
        if self.post is None:
            return
        p = self.post
        if tag == "a":
            if "js-user-profile-link" in classes and p["author_id"] is None:
                p["author_id"] = a.get("data-user-id")
            if a.get("data-expanded-url") is not None:
                p["urls"].append(a["data-expanded-url"])
        if tag == "b" and self._inside_all({"username", "js-action-profile-name"}, "span"):
            p["username"] = p["username"] or ""
            self.capture.append((depth, "username"))
        elif tag == "p" and "js-tweet-text" in classes:
            p["text"] = p["text"] or ""
            self.capture.append((depth, "text"))
        elif tag == "span" and "ProfileTweet-actionCount" in classes:
            if self._inside_all({"ProfileTweet-action--retweet"}, "span") and p["retweets"] is None:
                p["retweets"] = a.get("data-tweet-stat-count")
            elif self._inside_all({"ProfileTweet-action--favorite"}, "span") and p["favorites"] is None:
                p["favorites"] = a.get("data-tweet-stat-count")
        elif tag == "span" and "js-short-timestamp" in classes and self._inside_all({"time"}, "small"):
            if p["time"] is None:
                p["time"] = a.get("data-time")
        elif tag == "span" and "Tweet-geo" in classes and p["geo"] is None:
            p["geo"] = a.get("title")

    def _inside_all(self, classes: set[str], tag: str) -> bool:
        """Some element of the current post, up to the current one, is a
        ``tag`` carrying all of ``classes``."""
        return any(t == tag and classes <= c for t, c in self.stack[self.post_depth:])

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i)
                return

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            depth = len(self.stack)
            self.stack.pop()
            while self.capture and self.capture[-1][0] >= depth:
                self.capture.pop()
            if depth == self.withheld_depth:
                self.withheld_depth = -1
            if self.post is not None and depth == self.post_depth:
                self.post, self.post_depth, self.capture = self.outer.pop()

    def handle_data(self, data):
        if self.post is None or self.withheld_depth >= 0:
            return
        for field in {f for _, f in self.capture}:
            self.post[field] += data

    def finish(self) -> list[dict]:
        self.close()
        self._close_to(0)
        return self.posts


def walk_posts(items_html: str) -> list[dict]:
    """Raw fields of each post element of one HTML fragment, in order."""
    walker = _PostWalker()
    walker.feed(items_html)
    return walker.finish()


#: Characters of HTML that are walked before their posts are handed on, to bound memory.
SLICE_CHARS = 4 << 20


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols, walked = {n: [] for n in RAW_SCHEMA.names}, 0
        # only one page at a time is a Python string
        for page_id, html in zip(batch.column("page_id"), batch.column("items_html")):
            page_id, html = page_id.as_py(), html.as_py() or ""
            for pos, post in enumerate(walk_posts(html)):
                cols["page_id"].append(page_id)
                cols["pos"].append(pos)
                for n in RAW_SCHEMA.names[2:]:
                    cols[n].append(post[n])
            walked += len(html)
            if walked >= SLICE_CHARS:
                yield pa.RecordBatch.from_pydict(cols, schema=RAW_SCHEMA)
                cols, walked = {n: [] for n in RAW_SCHEMA.names}, 0
        yield pa.RecordBatch.from_pydict(cols, schema=RAW_SCHEMA)


def parse_page_envelope(pages: DataFrame) -> DataFrame:
    """Add ``envelope``: the decoded JSON body, null unless the whole body is
    one JSON value whose ``items_html`` is a string."""
    # in brackets, whatever follows the first value is an error or a second one
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    html = F.schema_of_variant(F.try_variant_get(body, "$[0].items_html", "variant"))
    valid = (html == "STRING") & F.try_variant_get(body, "$[1]", "variant").isNull()
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    return pages.withColumn("envelope", F.when(valid, F.from_json("body", PAGE_ENVELOPE, strict)))


def readable(envelope: Column) -> Column:
    return envelope.isNotNull() & envelope["items_html"].isNotNull()


def has_posts(items_html: Column) -> Column:
    return items_html.rlike(r"\S")


def explode_posts(pages: DataFrame) -> DataFrame:
    """Raw post fields, one row per post element of every readable page."""
    env = parse_page_envelope(pages.select("page_id", "body"))
    fragments = env.filter(readable(F.col("envelope")) & has_posts(F.col("envelope.items_html"))).select(
        "page_id", F.col("envelope.items_html").alias("items_html"))
    spark_schema = ("page_id bigint, pos int, tweet_id string, permalink_path string, username string, "
                    "author_id string, text string, retweets string, favorites string, time string, geo string, "
                    "urls array<string>")
    return spread(fragments, "page_id").mapInArrow(_extract_batches, spark_schema)


def parse_engagement_counts(c: Column) -> Column:
    """'1,234' -> 1234; missing or non-numeric -> null."""
    return F.regexp_replace(c, ",", "").try_cast("bigint")


def extract_post_fields(raw: DataFrame, permalink_base: str = PERMALINK_BASE) -> DataFrame:
    """Shape raw post fields into post columns (all Spark expressions)."""
    text = normalize_post_text(F.col("text"))
    ts, shown = post_timestamps(F.col("time"))
    return raw.select(
        "page_id", "pos",
        F.col("tweet_id").alias("id"),
        F.col("username"),
        ts.alias("date"),
        parse_engagement_counts(F.col("retweets")).alias("retweets"),
        parse_engagement_counts(F.col("favorites")).alias("favorites"),
        text.alias("text"),
        F.coalesce(F.col("geo"), F.lit("")).alias("geo"),
        extract_mentions(text).alias("mentions"),
        extract_hashtags(text).alias("hashtags"),
        F.concat(F.lit(permalink_base), F.col("permalink_path")).alias("permalink"),
        shown.alias("formatted_date"),
        extract_urls(F.col("urls")).alias("urls"),
        F.col("author_id").try_cast("bigint").alias("author_id"),
    )


POST_COLUMNS = ["page_id", "id", "username", "date", "retweets", "favorites", "text", "geo", "mentions",
                "hashtags", "permalink", "formatted_date", "urls", "author_id"]


def extract_posts(pages: DataFrame, permalink_base: str = PERMALINK_BASE, keep_position: bool = False) -> DataFrame:
    """Every post element of every readable page as a post row."""
    posts = extract_post_fields(explode_posts(pages), permalink_base)
    return posts if keep_position else posts.select(*POST_COLUMNS)
