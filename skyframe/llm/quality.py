"""Quality scores learned from preferences between documents (Bradley-Terry).

Each labelled good document is preferred to each labelled bad one. Under the
Bradley-Terry model the chance of a preference is the logistic function of the
difference of two scores; with scores linear in text features this is a
logistic regression on feature differences, without an intercept. A document
is accepted when its score is above the quantile of the labelled scores that
matches the share of bad labels.

Features describe writing habits and depend on the whole text only: shares and
counts of shouted words, of words ending in odd symbols, of stray symbols, of
immediate repeats, and the like. They are computed once per document, in one pass.

Every labelled document takes part in the fit and in the threshold. Large label sets would give
too many preferences, so each document is then compared with a few of the other kind; their number
grows with the labels, not with their square.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load
from .arrow import in_slices
from .workspace import Workspace, small_side

#: Signs that end words in ordinary prose.
PROSE_ENDS = frozenset(".,;:!?)]}\"'…»”’%")

#: Number of preferences up to which all are used, and documents of the rarer kind that each other one meets at least.
PAIRS = 100_000
OPPONENTS = 4

#: Documents of the rarer kind that are dealt out together.
DEALT = 1000

#: Score from which a document is accepted.
ACCEPT = 0.3


def text_features(text: str | None) -> list[float]:
    """Shares and logarithmic counts of unusual words; zeros for null, empty or wordless texts."""
    words = (text or "").split()
    n = len(words)
    if n == 0:
        return [0.0] * 13
    counts = (
        sum(w.isupper() and len(w) > 1 for w in words),
        sum(not w[-1].isalnum() and w[-1] not in PROSE_ENDS for w in words),
        sum(len(w) > 2 and not w[-1].isalnum() and w[-1] == w[-2] for w in words),
        sum(len(w) == 1 and not w.isalnum() for w in words),
        sum(a == b for a, b in zip(words, words[1:])),
    )
    return [
        *[c / n for c in counts],
        *[math.log1p(c) for c in counts],
        len(set(words)) / n * math.log1p(n),
        len(text) / n / 10,
        math.log1p(n),
    ]


def _features(docs: DataFrame) -> DataFrame:
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_features(text) for text in batch["text"].to_pylist()]
        return pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(in_slices(score), "doc_id long, features array<double>")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def preferences(rated: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Pairs (better, worse, better_id, worse_id) of good and bad documents of ``rated`` (doc_id, good, features).

    Both kinds are dealt out evenly to groups, in which all are compared; so every document is in some pair.
    """
    deal = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, min(n_good, n_bad) // DEALT)))
    together, of_kind = Window.partitionBy("deal"), Window.partitionBy("deal", "good").orderBy(F.xxhash64("doc_id"), "doc_id")
    rarer = F.least(F.count_if("good").over(together), F.count_if(~F.col("good")).over(together))
    groups = F.greatest(F.floor(rarer / max(OPPONENTS, PAIRS // max(n_good, n_bad))), F.lit(1))
    dealt = rated.withColumn("deal", deal).withColumn("group", F.row_number().over(of_kind) % groups)
    better, worse = (
        dealt.where(F.col("good") == good).select("deal", "group", F.col("features").alias(name), F.col("doc_id").alias(f"{name}_id"))
        for good, name in ((True, "better"), (False, "worse"))
    )
    return better.join(worse, ["deal", "group"]).drop("deal", "group")


def _fit(rated: DataFrame) -> tuple[np.ndarray, float] | None:
    """Weights and acceptance threshold from ``rated`` (doc_id, good, features); None without both kinds."""
    counts = {row.good: row["count"] for row in rated.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    # Half of the pairs are turned round, so that both outcomes occur.
    turned = F.pmod(F.xxhash64("better_id", "worse_id"), F.lit(2))
    pairs = preferences(rated, counts[True], counts[False]).select(
        turned.cast("double").alias("label"),
        array_to_vector(F.zip_with("better", "worse", lambda b, w: (b - w) * (turned * 2 - 1))).alias("features"),
    )
    weights = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(pairs).coefficients.toArray()
    bad_share = counts[False] / sum(counts.values())
    threshold = rated.agg(F.percentile_approx(_raw_score(weights), bad_share, 100_000)).first()[0]
    return weights, threshold


def _raw_score(weights: np.ndarray) -> Column:
    return sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored, and so are labels that
    are null or belong to held-out documents. Returns doc_id, held_out, score (0 to 1)
    and predicted (1 from a score of 0.3). A null text counts as empty. Rows that repeat a doc_id are
    scored by their own texts. When the labels hold only one kind, nothing can be
    preferred: every score is 0.5. An empty table gives an empty table.
    """
    with Workspace(docs.sparkSession) as ws:
        features = ws.result(_features(docs), "features")
        known = labels.where("quality in (0, 1)").where(~is_held_out(F.col("doc_id"))).select(
            F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good")
        )
        rated = ws.table(features.join(small_side(known), "doc_id"), "rated")
        model = _fit(rated)
    if model is None:
        score = F.lit(0.5)
    else:
        weights, threshold = model
        margin = _raw_score(weights) - F.lit(float(threshold)) + F.lit(math.log(ACCEPT / (1 - ACCEPT)))
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return features.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    A doc_id that several rows share stays when any of them is accepted; rows without a doc_id stay.
    """
    by_id = quality_scores(docs, labels).where("doc_id is not null").groupBy("doc_id").agg(F.max("predicted").alias("kept"))
    rejected = by_id.where("kept = 0").select("doc_id")
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(docs.columns)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` of four in five of them."""
    return quality_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
