"""Text normalisation, tokenising and entity extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, digits and underscore: a "word character" for tags,
# mentions and search terms (Java's \w alone would cut '#Québec' to '#Qu').
WORD_CHARS = r"[\p{L}\p{N}_]"


def clean_text(text: Column) -> Column:
    """Delete every character other than ASCII letters, digits and white space,
    lower-case, then trim spaces. Deleting (not replacing) keeps e.g. a URL as
    one token and turns 'Québec' into 'qubec'. Joining the runs of characters
    that stay takes far less time than deleting the others one by one."""
    return F.trim(F.lower(F.array_join(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9\s]+"), 0), "")))


def tokenize(text: Column) -> Column:
    """Split on single spaces; adjacent spaces leave empty tokens."""
    return F.split(text, " ", -1)


def non_empty_tokens(text: Column) -> Column:
    return F.filter(F.split(text, " ", -1), lambda t: t != "")


def normalize_post_text(text: Column) -> Column:
    """Join '# x' to '#x' and '@ x' to '@x', collapse white space runs, trim."""
    joined = F.replace(F.replace(text, F.lit("# "), F.lit("#")), F.lit("@ "), F.lit("@"))
    return F.trim(F.regexp_replace(joined, r"[\s\p{Z}\u0085\u001C-\u001F]+", " "))


def extract_hashtags(text: Column) -> Column:
    """Space-joined '#' + word characters (possibly none), in order with repeats."""
    return F.array_join(F.regexp_extract_all(text, F.lit("#" + WORD_CHARS + "*"), 0), " ")


def extract_mentions(text: Column) -> Column:
    """Space-joined '@' + word characters (possibly none), in order with repeats."""
    return F.array_join(F.regexp_extract_all(text, F.lit("@" + WORD_CHARS + "*"), 0), " ")


def search_words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_CHARS + "+"), 0)


def split_tags(tags: Column) -> Column:
    """Split a space-joined tag string on single spaces (repeats and '' kept)."""
    return F.split(tags, " ", -1)


def tag_set(tags: Column) -> Column:
    """Distinct non-empty tags of a tag string."""
    return F.array_distinct(F.filter(F.split(tags, " ", -1), lambda t: t != ""))


def lowercase_hashtags(tags: Column) -> Column:
    """Lower-case a tag string; every later tag rule matches lower case."""
    return F.lower(tags)


def extract_urls(expanded: Column) -> Column:
    """Comma-join an array of expanded links in order, skipping missing ones."""
    return F.array_join(F.filter(expanded, lambda u: u.isNotNull()), ",")
