"""Text quality by co-training: two classifiers with different views teach each other.

One classifier sees the text's content (signs, capitals, repetition), the other what is known
of the page (source, language, length, layout).  Both start from the labelled documents.  In each
round either one labels the documents that it is sure of for the other one to learn from, so that
unlabelled documents count too.  In the end both views are weighed against each other on labelled
documents, which also calibrates the result, and all documents are scored.
"""

from __future__ import annotations

import re
import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 2
#: A view labels a document for the other one beyond these probabilities of being good.
SURE_GOOD, SURE_BAD = 0.98, 0.05
#: Sources and languages share this many features by their hash.
CATEGORIES = 32
#: Of the labelled documents, one part of so many is kept for the calibration.
PARTS = 4
KEPT_FROM = 0.5

UPPER, DIGIT, PLAIN_SIGN = string.ascii_uppercase, string.digits, ".,;:'\"-()?"
ODD_SIGN = "".join(c for c in string.punctuation if c not in PLAIN_SIGN)


def content_features() -> Column:
    """What the content view sees of ``text``: shares of odd signs, capitals, digits and repeated words, word length, and whether there is any text."""
    size = F.length("text")
    share = lambda signs: F.length(F.regexp_replace("text", f"[^{re.escape(signs)}]+", "")) / size
    words = F.filter(F.split("text", r"[ \t\r\n]+"), lambda w: w != "")
    counted = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), (F.size(F.array_distinct(w)) / F.least(F.size(w), F.lit(4000))).alias("fresh")))  # long texts repeat their common words anyway
    at_most = lambda most, value: F.least(F.lit(float(most)), value)
    seen = F.transform(counted, lambda w: F.array(
        at_most(1, 10 * share(ODD_SIGN)), at_most(1, 5 * share(UPPER)), at_most(1, 5 * share(DIGIT)), 5 * share(PLAIN_SIGN),
        1 - at_most(1, w["fresh"]), F.greatest(F.lit(0.0), 0.4 - w["fresh"]) * 5, at_most(3, size / w["n"] / 10), F.lit(0.0)))
    return F.when(F.regexp_like("text", F.lit(r"[^ \t\r\n]")), F.get(seen, F.lit(0))).otherwise(F.array(*[F.lit(x) for x in [0.0] * 7 + [1.0]]))


def page_features(docs: DataFrame) -> Column:
    """What the page view sees: length, lines and, by their hash, source and language; absent columns count as null."""
    known = lambda name: F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
    characters = F.coalesce(F.length("text"), F.lit(0))
    lines = characters - F.coalesce(F.length(F.translate("text", "\n", "")), F.lit(0)) + 1
    numbers = [F.log1p(characters) / 10, F.log1p(lines) / 5, F.log1p(characters / lines) / 10]
    place = lambda name: F.pmod(F.xxhash64(F.lit(name), known(name)), F.lit(CATEGORIES))
    flags = F.transform(F.sequence(F.lit(0), F.lit(CATEGORIES - 1)), lambda i: ((i == place("source")) | (i == place("lang"))).cast("double"))
    return F.concat(F.array(*numbers), flags)


def evidence(features: str, weights: tuple[list[float], float]) -> Column:
    """The log odds that a linear model gives an array of features."""
    each = F.zip_with(F.col(features), F.array(*map(F.lit, weights[0])), lambda x, w: x * w)
    return F.aggregate(each, F.lit(weights[1]), lambda a, b: a + b)


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def fit(rows: DataFrame, features: str) -> tuple[list[float], float]:
    """A logistic regression of ``good`` on an array of features, over all rows."""
    model = LogisticRegression(labelCol="good", maxIter=25, regParam=1e-4).fit(rows.select(array_to_vector(features).alias("features"), F.col("good").cast("double")))
    return [float(w) for w in model.coefficients], float(model.intercept)


def with_both_kinds(some: DataFrame, all_rows: DataFrame) -> DataFrame:
    """``some`` of the labelled rows if good and bad ones are among them, else all."""
    least, most = some.agg(F.min("good"), F.max("good")).first()
    return some if least != most else all_rows


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, the probability from 0 to 1 that a document is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0); null labels are left out, a document
    labelled both ways is good.  All rows and columns of ``docs`` stay (one named
    ``quality_score`` is replaced).  Null and empty texts are scored as such.  Without labels of
    both kinds every document gets the share of good ones, or 1 if there are no labels; with too
    few to calibrate on labels of their own, the same ones serve for both.
    """
    docs = docs.drop("quality_score").withColumn("text", F.col("text").cast("string"))
    both = [content_features().alias("_content"), page_features(docs).alias("_page")]
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality").cast("int")).alias("good"))
    rows = docs.select(F.col("doc_id").cast("long"), *both).join(known, "doc_id", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).drop("doc_id").checkpoint()
    gold = rows.where("good is not null")
    share = gold.agg(F.avg("good")).first()[0]
    if share in (None, 0, 1):
        return docs.withColumn("quality_score", F.lit(1.0 if share is None else float(share)))
    learned, unlabelled = with_both_kinds(gold.where("part > 0"), gold), rows.where("good is null")
    views = {"_content": fit(learned, "_content"), "_page": fit(learned, "_page")}
    for _ in range(ROUNDS):
        taught = {}
        for own, other in (("_content", "_page"), ("_page", "_content")):
            p = probability(evidence(other, views[other]))
            sure = F.when(p >= SURE_GOOD, 1).when(p <= SURE_BAD, 0)
            taught[own] = fit(learned.unionByName(unlabelled.withColumn("good", sure).where("good is not null")), own)
        views = taught
    odds = F.array(*(evidence(name, weights) for name, weights in views.items()))
    weighed = fit(with_both_kinds(gold.where("part = 0"), gold).withColumn("_views", odds), "_views")
    return (docs.select("*", *both).withColumn("_views", odds).withColumn("quality_score", probability(evidence("_views", weighed)))
            .drop("_content", "_page", "_views"))
