"""Toxicity scores from two class-conditional Kneser-Ney models of how words are spelled.

Toxic words are rare, so both models predict a word letter by letter: counts of letter n-grams are
kept for toxic and for ordinary documents, and what a class has not seen backs off to shorter
n-grams whose continuation counts all documents of the corpus share.  A word that neither
class knows thus speaks for neither.  A document's score compares its log-likelihoods under both
models: the difference over the whole text, every repeat included, by its length; beside it the
mean of its most toxic words, less what so many words reach by chance, and the mean excess over its
different words.  Labelled documents set aside turn these into a probability.
"""

from __future__ import annotations

import functools
import math
import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER, DISCOUNT = 5, 0.75
#: Labelled documents that the class models and their calibration are learned from, at most.
LABELLED_DOCUMENTS = 20_000
#: Of four parts of them, one is set aside for the calibration.
PARTS = 4
TOP_WORDS, CHANCE_WORDS, EXCESS = 5, 25, 2.0
#: What is compared: all words in all places, the most toxic ones, and what single words exceed the usual by.
FEATURES = ("mean", "top", "excess")
#: Words that a worker remembers.
REMEMBERED = 1_000_000
LONGEST_WORD = 40


SIGNS = re.compile(r"[!-/:-@\[-`{-~]+")


def pieces(run: str) -> list[str]:
    """A long run without blanks as words: parted at signs, then in pieces that overlap, so no n-gram is missed."""
    step = LONGEST_WORD - ORDER + 1
    return [word[i : i + LONGEST_WORD] for word in SIGNS.split(run) if word for i in range(0, max(1, len(word) - ORDER + 1), step)]


def word_counts(text: str | None) -> Counter[str]:
    """How often each word occurs in a text."""
    found = Counter((text or "").lower().split())
    for run in [w for w in found if len(w) > LONGEST_WORD]:
        n = found.pop(run)
        for piece in pieces(run):
            found[piece] += n
    return found


def distinct_words(text: str | None) -> set[str]:
    found = set((text or "").lower().split())
    for run in [w for w in found if len(w) > LONGEST_WORD]:
        found.remove(run)
        found.update(pieces(run))
    return found


def grams(word: str) -> list[str]:
    """The letter n-grams of a word without its punctuation, one ending at each letter and one at its end."""
    letters = word
    if not letters.isalpha():
        letters = "".join(filter(str.isalpha, letters))
    if not letters:
        return []
    line = "^" * (ORDER - 1) + letters + "$"
    return [line[i : i + ORDER] for i in range(len(line) - ORDER + 1)]


def class_counts(labelled: DataFrame) -> dict[str, tuple[int, int]]:
    """How often each n-gram occurs in ordinary and in toxic documents (``text``, ``toxic``); each word counts once a document."""

    def count(batches):
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(distinct_words(text))
        out: tuple[Counter, Counter] = Counter(), Counter()
        for words, found in zip(seen, out, strict=True):
            for word, n in words.items():
                for g in grams(word):
                    found[g] += n
        every = list(out[0] | out[1])
        yield pa.RecordBatch.from_pydict({"gram": pa.array(every, pa.string()), "ordinary": pa.array([out[0][g] for g in every], pa.int64()), "toxic": pa.array([out[1][g] for g in every], pa.int64())})

    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "gram string, ordinary long, toxic long")
    return {g: (a, b) for g, a, b in rows.groupBy("gram").agg(F.sum("ordinary"), F.sum("toxic")).collect()}  # bounded by the labelled documents


def corpus_grams(docs: DataFrame) -> DataFrame:
    """The distinct letter n-grams of all documents."""

    def find(batches):
        words: set[str] = set()
        told: set[str] = set()
        for batch in batches:
            new: set[str] = set()
            for text in batch.column(0).to_pylist():
                fresh = distinct_words(text) - words
                for word in fresh:
                    new.update(grams(word))
                words |= fresh
                if len(words) > REMEMBERED:
                    words.clear()
            yield pa.RecordBatch.from_pydict({"gram": pa.array(list(new - told), pa.string())})
            told = told | new if len(told) < REMEMBERED else new

    return docs.select(F.col("text").cast("string")).mapInArrow(find, "gram string").distinct()


def shared_backoff(docs: DataFrame, needed: Iterable[str]) -> Callable[[str], float]:
    """The lower orders' Kneser-Ney probability of the last letter of an n-gram, for the ends of the ``needed`` ones.

    An n-gram counts as often as there are different letters before it in all documents.
    """
    spark, level = docs.sparkSession, corpus_grams(docs)
    counts: dict[str, tuple[int, int, int]] = {}
    ends = set(needed)
    for size in range(ORDER - 1, 0, -1):
        ends = {g[1:] for g in ends}
        level = level.select(F.substring("gram", 2, size).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
        if size == ORDER - 1:
            level = level.checkpoint()
        context = F.substring("gram", 1, size - 1)
        after = level.groupBy(context.alias("context")).agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        wanted = spark.createDataFrame([(g,) for g in sorted(ends)] , "gram string")
        rows = wanted.join(level, "gram", "left").withColumn("context", context).join(after, "context", "left")
        counts |= {g: (n or 0, total or 0, kinds or 0) for g, n, total, kinds in rows.select("gram", "n", "all", "kinds").collect()}

    @functools.cache
    def probability(gram: str) -> float:
        if not gram:
            return 1e-3
        n, total, kinds = counts[gram]
        lower = probability(gram[1:])
        return (max(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower

    return probability


def compare(counts: dict[str, tuple[int, int]], backoff: Callable[[str], float]) -> dict[str, float]:
    """The log of toxic to ordinary likelihood by n-gram, and by context for letters that neither class has there."""
    total, kinds = [Counter(), Counter()], [Counter(), Counter()]
    for gram, both in counts.items():
        for c in (0, 1):
            total[c][gram[:-1]] += both[c]
            kinds[c][gram[:-1]] += both[c] > 0
    weight = lambda c, context: DISCOUNT * kinds[c][context] / total[c][context] if total[c][context] else 1.0
    ratio = {h: math.log(weight(1, h) / weight(0, h)) for h in total[0] | total[1]}
    for gram, both in counts.items():
        h, lower = gram[:-1], backoff(gram[1:])
        p = [(max(both[c] - DISCOUNT, 0) / total[c][h] if total[c][h] else 0) + weight(c, h) * lower for c in (0, 1)]
        ratio[gram] = math.log(p[1] / p[0])
    return ratio


class WordRatios(dict):
    """The log ratio of a word, worked out when it is first met."""

    def __init__(self, ratio: dict[str, float]):
        super().__init__()
        self.ratio = ratio

    def __missing__(self, word: str) -> float:
        get = self.ratio.get
        value = sum([r if (r := get(g)) is not None else get(g[:-1], 0.0) for g in grams(word)])
        if len(self) < REMEMBERED:
            self[word] = value
        return value

    def features(self, text: str | None) -> tuple[float, float, float]:
        counts = word_counts(text)
        n = len(counts)
        ratios = np.fromiter(map(self.__getitem__, counts), float, n)
        times = np.fromiter(counts.values(), float, n)
        top = np.partition(ratios, n - TOP_WORDS)[n - TOP_WORDS :] if n > TOP_WORDS else ratios
        return ratios @ times / max(times.sum(), 1), top.sum() / TOP_WORDS - math.log(n + CHANCE_WORDS), np.maximum(ratios - EXCESS, 0).sum() / max(n, TOP_WORDS)


@functools.lru_cache(maxsize=1)
def word_ratios(packed: bytes) -> WordRatios:
    return WordRatios(pickle.loads(packed))


def with_features(docs: DataFrame, sent) -> DataFrame:
    """``docs`` with the comparisons ``FEATURES`` in place of ``text``."""
    docs = docs.select(*[c for c in docs.columns if c != "text"], "text")

    def score(batches):
        features = word_ratios(sent.value).features
        for batch in batches:
            found = [features(t) for t in batch.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array([f[i] for f in found], pa.float64()) for i in range(len(FEATURES)))], names=[*batch.schema.names[:-1], *FEATURES])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema[:-1])
    return docs.mapInArrow(score, schema + ", ".join(f"{name} double" for name in FEATURES))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for each row of ``docs``; only its ``text`` counts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0) of documents to learn from; of more than
    ``LABELLED_DOCUMENTS``, those with the smallest hash of their id are used.  Null labels are
    left out; a document labelled both ways is toxic.  Null and empty texts score as texts
    without any sign of toxicity.  Without labels of both kinds every score is the toxic share.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS).collect()
    chosen = spark.createDataFrame(chosen, "doc_id long, toxic int").withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)))
    labelled = docs.join(F.broadcast(chosen), "doc_id").checkpoint()
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0, 1):
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    counts = class_counts(labelled.where("part > 0"))
    sent = spark.sparkContext.broadcast(pickle.dumps(compare(counts, shared_backoff(docs, counts))))
    aside = np.array(with_features(labelled.where("part = 0").select("toxic", "text"), sent).collect(), float).reshape(-1, 1 + len(FEATURES))
    *weights, constant = map(float, logistic(aside[:, 1:], aside[:, 0]))
    total = sum((w * F.col(name) for w, name in zip(weights, FEATURES, strict=True)), F.lit(constant))
    return with_features(docs, sent).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
