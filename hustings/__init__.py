"""Election-campaign post analytics on Apache Spark.

The package turns collected social posts into the data a campaign dashboard
draws: it extracts posts from stored search-result pages, reads and writes the
delimited post archive, streams archive lines into an enriched post store
(cleaned text, lexicon sentiment, party label), and computes hashtag, volume,
sentiment and issue reports plus author, graph and text-similarity analytics.

Layout:

* ``functions`` -- ``Column -> Column`` building blocks (parsing, text, dates,
  party and sentiment rules).
* ``sources``   -- readers and writers: tables, archive files, result pages,
  the post store and report files.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations.
* ``streaming`` -- Structured Streaming jobs over archive lines.
* ``plans``     -- runnable jobs ``job(spark, tables_dir, ...)`` that read the
  input tables from a folder and return the result DataFrame.
"""

__version__ = "0.1.0"
