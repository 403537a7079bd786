"""A quality classifier taught by two views of a document that teach each other.

One model reads the words, the other only facts about the page: its source,
language, size and layout. Both start from the labelled documents; in each
round both judge all unlabelled ones, and what either is certain of becomes
examples for the other. Their scores are calibrated on labelled documents kept
apart and added up as odds.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.columns import plain_words
from hustings.llm.storage import stored

#: Most labelled documents that a model is fitted to, and most that either view teaches the other in
#: a round (about; drawn by hash of the id). All documents are judged, whatever their number.
TRAINING_DOCS = 12_000
ROUNDS, CERTAIN = 2, 0.97
#: Words count if several labelled documents have them; of more words than these, the most frequent.
MIN_DOCS, MAX_WORDS = 3, 1 << 16
VIEWS = {"words": "word_features", "page": "page_features"}
#: Few words tell toxic or poor texts: all others get no weight, so that chance finds in a few texts don't count.
PENALTY = {"words": {"regParam": 0.0002, "elasticNetParam": 1.0, "standardization": False}, "page": {"regParam": 0.01}}


def log_count(pattern: str) -> Column:
    return F.log1p(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(pattern)).cast("double"))


def page_facts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the distinct words as ``terms`` (an empty one always among them) and facts about the page."""
    facts = {"size": F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")), "lines": log_count("\n"),
             "capitals": log_count("[A-Z]{2,}"), "marks": log_count(r"[!|#*$%&<>]+")}
    return docs.select("doc_id", "source", "lang", F.array_append(F.array_distinct(plain_words(F.col("text"))), "").alias("terms"),
                       *(c.alias(n) for n, c in facts.items()))


def learn_features(docs: DataFrame, labels: DataFrame) -> PipelineModel:
    """The words that models of ``labels`` (``doc_id``) can know, and how pages are described."""
    known = page_facts(drawn(docs, labels).join(drawn(labels, labels).select("doc_id"), "doc_id", "left_semi"))
    words = CountVectorizer(inputCol="terms", outputCol=VIEWS["words"], minDF=MIN_DOCS, vocabSize=MAX_WORDS, binary=True)
    facts = [c for c in known.columns if c not in ("doc_id", "terms")]
    page = FeatureHasher(inputCols=facts, outputCol=VIEWS["page"], numFeatures=1 << 12)
    return PipelineModel([words.fit(known), page])


def with_features(docs: DataFrame, features: PipelineModel) -> DataFrame:
    """``doc_id`` and both views' features of every row; of the other columns
    only ``text``, ``source`` and ``lang`` are read. They serve any number of
    models, so store them if there are several."""
    return features.transform(page_facts(docs)).select("doc_id", *VIEWS.values())


def margin(model: LogisticRegressionModel, view: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's log odds as column ``view``."""
    return model.transform(rows).withColumn(view, vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "probability", "prediction")


@dataclass
class QualityModel:
    """Both views' models, their calibration (slope and shift), the labels' log
    odds and the score from which a document is kept."""

    models: dict[str, LogisticRegressionModel]
    calibration: dict[str, tuple[float, float]]
    prior: float
    threshold: float = 0.5

    def score(self, rows: DataFrame) -> DataFrame:
        """One row per row of ``rows`` (see ``with_features``): ``doc_id``, the
        probabilities ``words_score`` and ``page_score``, their combination
        ``score``, and ``kept`` (a score of ``threshold`` or more). Null texts
        are empty ones."""
        return self.judge(rows).drop(*VIEWS.values())

    def judge(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have both views' features, with the columns of ``score``."""
        scored, odds = rows, F.lit(-self.prior)
        for view, model in self.models.items():
            scored = margin(model, view, scored)
            slope, shift = self.calibration[view]
            odds += F.col(view) * slope + shift
        chance = lambda x: 1 / (1 + F.exp(-x))
        views = [chance(F.col(v) * a + b).alias(f"{v}_score") for v, (a, b) in self.calibration.items()]
        return scored.select(*rows.columns, *views, chance(odds).alias("score")).withColumn("kept", F.col("score") >= self.threshold)


def score_both(rows: DataFrame, quality: QualityModel, clean: QualityModel) -> DataFrame:
    """The scores of ``quality`` for every row of ``rows``, with ``clean_score``,
    the chance that it is not toxic; ``kept`` if both models keep it."""
    judged = clean.judge(rows).select("doc_id", *VIEWS.values(), F.col("score").alias("clean_score"), F.col("kept").alias("clean"))
    return quality.judge(judged).withColumn("kept", F.col("kept") & F.col("clean")).drop("clean", *VIEWS.values())


def sampled(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """About ``share`` of the rows, the same ones each time."""
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20)))


def drawn(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose ids are among about ``TRAINING_DOCS`` labelled ones."""
    return sampled(rows, TRAINING_DOCS / max(labels.count(), 1), 0)


def tuned_threshold(scored: DataFrame) -> float:
    """The score below which documents are dropped with the best F2 measure:
    finding those of label 0 counts twice as much as sparing the others. A half
    if only one label occurs."""
    rows = sorted((r.score, r.label) for r in scored.select("score", "label").collect())  # a fifth of the labelled documents drawn
    scores, bad = np.array([r[0] for r in rows]), np.array([r[1] == 0 for r in rows], bool)
    if bad.all() or not bad.any():
        return 0.5
    measure = 5 * np.cumsum(bad) / (4 * bad.sum() + np.arange(1, len(bad) + 1))
    best = int(np.argmax(measure[:-1]))
    return float(scores[best] + scores[best + 1]) / 2


def train(rows: DataFrame, labels: DataFrame, rounds: int = ROUNDS, tuned: bool = False, taught_docs: int = TRAINING_DOCS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1; null ones are ignored)
    and the features of all documents, ``rows``.

    In each round both views judge every unlabelled row; about ``taught_docs``
    of those that one is certain of are drawn to teach the other.
    With ``tuned``, the threshold is chosen on documents kept apart, so that a
    rare label 0 is found; else it is a half.
    Raises ValueError unless both labels occur.
    """
    labels = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    known = stored(drawn(rows, labels).join(drawn(labels, labels), "doc_id"), "labelled")
    held = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0
    examples, apart = known.filter(~held), known.filter(held)
    counts = {r.label: r.n for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if set(counts) != {0.0, 1.0}:
        raise ValueError("training needs documents of both labels")
    prior = log(counts[1.0] / counts[0.0])
    pool = rows.join(F.broadcast(known.select("doc_id").distinct()), "doc_id", "left_anti")  # at most TRAINING_DOCS ids
    taught = {view: examples for view in VIEWS}
    for turn in range(rounds + 1):
        models = {view: LogisticRegression(featuresCol=VIEWS[view], maxIter=30, **PENALTY[view]).fit(taught[view]) for view in VIEWS}
        if turn < rounds:
            lessons = certain_rows(pool, models, prior, taught_docs)
            taught = {other: examples.unionByName(lessons.filter(F.col(view).isNotNull()).select(*rows.columns, F.col(view).alias("label")))
                      for view, other in zip(VIEWS, reversed(VIEWS))}
    model = QualityModel(models, {v: calibrate(m, v, apart) for v, m in models.items()}, prior)
    if tuned:
        model.threshold = tuned_threshold(model.judge(apart))
    return model


def certain_rows(pool: DataFrame, models: dict[str, LogisticRegressionModel], prior: float, most: int) -> DataFrame:
    """Rows of which a model is certain, with its label in the column named for
    its view (null where it isn't, or beyond about ``most`` rows a view).

    What the row shows must be enough by itself: that a label is common
    (``prior``, its log odds) makes nothing certain."""
    sure, judged = log(CERTAIN / (1 - CERTAIN)), pool
    for view, model in models.items():
        judged = margin(model, view, judged).withColumn(view, F.when(F.col(view) - max(prior, 0.0) >= sure, 1.0).when(
            F.col(view) - min(prior, 0.0) <= -sure, 0.0))
    found = judged.agg(*(F.count(view).alias(view) for view in models)).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    lessons = judged.withColumns({view: F.when(draw < most / max(found[view], 1), F.col(view)) for view in models})
    return stored(lessons.filter(F.coalesce(*models).isNotNull()), "lessons")


def calibrate(model: LogisticRegressionModel, view: str, apart: DataFrame) -> tuple[float, float]:
    """Slope and shift that turn log odds into those seen on documents kept apart."""
    odds = margin(model, view, apart).select("label", F.col(view).alias("m"))
    if odds.select("label").distinct().count() < 2:
        return 1.0, 0.0
    hashed = FeatureHasher(inputCols=["m"], outputCol="f", numFeatures=1).transform(odds)
    fitted = LogisticRegression(featuresCol="f", regParam=1e-4).fit(hashed)
    return float(fitted.coefficients[0]), float(fitted.intercept)
