"""Nearest vectors by inner product, along several shifted space-filling curves.

Vectors are projected to a few random directions, again for each curve, shifted and put in
the order of a Hilbert curve, on which near points mostly lie near each other.  Every curve is
range-partitioned into blocks of equal weight.  A query reads the blocks around its place on each
curve; what it finds there is ranked by the exact product and merged over the curves.

Windows are shares of all vectors, not fixed numbers: without any clusters in the data, as many
more vectors have to be compared as there are, and recall stays the same at every size.

Curves tell vectors of like length apart best, so each range of lengths has its own; a query asks
in all of them.  A range with few vectors has no curves: all its vectors are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVES, DIRECTIONS, BITS = 16, 4, 12
#: Blocks of a curve, and how many of them a query reads on either side of its own.
BLOCKS, AROUND = 30, 1
#: Below so many vectors in a range of lengths, where a window would hold under two thousand, all are compared.
CURVES_FROM = 20_000
#: There, queries are dealt out to so many groups, as large as those that meet in a block.
GROUPS = BLOCKS // (2 * AROUND + 1)
#: Rows from which the blocks' limits are taken.
SAMPLE_ROWS = 20_000
#: Vectors and queries that one task compares at a time.
TILE_VECTORS, TILE_QUERIES = 20_000, 5_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of whole-numbered points (rows, each number below ``2 ** bits``) on a Hilbert curve.

    Walks from the coarsest bit down, undoing at each level the turn and the mirroring of the
    curve inside its cell; what is left is the place in Gray code.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            mirrored = (axis >> level) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    gray = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(gray[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((gray[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    gray ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in gray:
            key = key << 1 | (axis >> level) & 1
    return key


@dataclass
class Curves:
    """Projections, shifts and block limits of all curves; its size depends on the dimension only."""

    longest: float
    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shift: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 1) -> Curves:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(CURVES, sample.shape[1] + 1, min(DIRECTIONS, sample.shape[1] + 1)))
        new = cls(float(np.linalg.norm(sample, axis=1).max()), np.linalg.qr(directions)[0], *[np.zeros(0)] * 4)
        places = new.project(sample)
        new.low, new.high = places.min(1, keepdims=True), places.max(1, keepdims=True)
        new.shift = rng.random((CURVES, 1, places.shape[2]))
        new.limits = np.quantile(new.keys(places), np.arange(1, BLOCKS) / BLOCKS, axis=1, method="lower").T
        return new

    def project(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Projections by curve.  One more coordinate makes all vectors equally long, so the nearest have the largest product."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1)))
        return np.hstack([vectors, rest[:, None]]) @ self.directions

    def keys(self, places: np.ndarray) -> np.ndarray:
        inside = np.clip((places - self.low) / np.maximum(self.high - self.low, 1e-12), 0, 1)
        cells = ((inside + self.shift) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        return np.array([hilbert_keys(c, BITS) for c in cells])

    def blocks(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """The block of each vector on each curve.  The best partners of a query lie further out than itself."""
        keys = self.keys(self.project(vectors, queries) * (1.5 if queries else 1))
        return np.array([np.searchsorted(limits, k, side="left") for limits, k in zip(self.limits, keys, strict=True)]).T


def vector_cells(curves: list[Curves | None], at: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The numbers of the cells where queries find each vector; ``at`` says which of the ``curves`` are its own."""
    out = [np.zeros(0, np.int32)] * len(at)
    for i in np.unique(at):
        own = np.flatnonzero(at == i)
        if curves[i] is None:
            cells = np.tile(np.arange(GROUPS), (len(own), 1))
        else:
            cells = np.arange(CURVES) * BLOCKS + curves[i].blocks(vectors[own])
        for row, c in zip(own, (cells + i * CURVES * BLOCKS).astype(np.int32), strict=True):
            out[row] = c
    return out


def query_cells(curves: list[Curves | None], groups: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """The numbers of the cells that each query reads, in every range of lengths."""
    found = []
    for i, own in enumerate(curves):
        if own is None:
            cells = groups[:, None]
        else:
            first = np.clip(own.blocks(queries, True) - AROUND, 0, BLOCKS - 1 - 2 * AROUND)  # windows at an end reach further in
            cells = ((np.arange(CURVES) * BLOCKS + first)[:, :, None] + np.arange(2 * AROUND + 1)).reshape(len(queries), -1)
        found.append(cells + i * CURVES * BLOCKS)
    return list(np.hstack(found).astype(np.int32))


def first_distinct(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` distinct pairs of id and score with the largest scores, equal scores by id."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    return ids[new][:k], scores[new][:k]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of vectors that are neither null, zero nor hold null or non-finite numbers."""
    number = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), number.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~F.exists("embedding", bad)).where(F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` found with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are not used.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, equal scores by ``vec_id``.  A vector is no neighbour of
    a query with its own id.  Unusable vectors (see ``usable``) and those of another
    dimension than the first take no part; rows that repeat count once.
    """
    spark, schema = vectors.sparkSession, "query_id long, ids array<long>, scores array<double>"
    # Ranges of lengths that differ by a factor of two at most; vectors of length one lie in the middle of theirs.
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    found = usable(vectors).withColumn("range", F.coalesce(F.floor(F.log2(length) + 0.5), F.lit(-10_000)).cast("long"))
    first_row = found.orderBy(F.xxhash64("vec_id"), "vec_id").select(F.size("embedding")).first()
    if first_row is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_size = F.size("embedding") == first_row[0]
    counts = dict(map(tuple, found.where(of_size).groupBy("range").agg(F.count_distinct(F.xxhash64("embedding"))).collect()))
    ranges = sorted(counts)
    large = [x for x in ranges if counts[x] >= CURVES_FROM]
    curves: list[Curves | None] = [None] * len(ranges)
    if large:
        part = F.pmod(F.xxhash64(F.lit("sample"), "embedding"), F.lit(1_000_000))
        chosen = F.lit(False)
        for x in large:
            chosen |= (F.col("range") == x) & (part < int(1_000_000 * SAMPLE_ROWS / len(large) / counts[x]) + 1)
        sample = found.where(of_size & chosen).select("range", "embedding").distinct().toPandas()
        for x, own in sample.groupby("range")["embedding"]:
            curves[ranges.index(x)] = Curves.fit(np.stack(own))
    # Equal vectors are one point: no query needs more of their ids than it may return, and one for itself.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = (found.where(of_size).distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
              .groupBy("range", "embedding").agg(F.collect_list("vec_id").alias("ids")))
    asked = usable(queries).where(of_size).distinct()

    @F.pandas_udf("array<int>")
    def having(own: pd.Series, embedding: pd.Series) -> pd.Series:
        return pd.Series(vector_cells(curves, np.searchsorted(ranges, own), np.stack(embedding)) if len(own) else [], dtype=object)

    @F.pandas_udf("array<int>")
    def asked_of(group: pd.Series, embedding: pd.Series) -> pd.Series:
        return pd.Series(query_cells(curves, group.to_numpy(), np.stack(embedding)) if len(group) else [], dtype=object)

    n_vectors, n_queries = sum(counts.values()), asked.count()
    tiles = -(-n_vectors // (BLOCKS * TILE_VECTORS)), -(-n_queries * (2 * AROUND + 1) // (BLOCKS * TILE_QUERIES)) or 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    tile = lambda n, column: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    cell = ["cell", "vector_tile", "query_tile"]
    sides = (points.select("*", F.explode(having("range", "embedding")).alias("cell"))
             .withColumn("vector_tile", tile(tiles[0], "embedding")).select("*", every(tiles[1], "query_tile")))
    group = F.pmod(F.xxhash64(F.lit("group"), "vec_id"), F.lit(GROUPS))
    asking = (asked.select("*", F.explode(asked_of(group, "embedding")).alias("cell"))
              .withColumn("query_tile", tile(tiles[1], "vec_id")).select("*", every(tiles[0], "vector_tile")))

    def best(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame(columns=["query_id", "ids", "scores"], dtype=object)
        ask, have, each = np.stack(q["embedding"]), np.stack(v["embedding"]), v["ids"].map(len).to_numpy()
        held = np.arange(each.max()) < each[:, None]
        ids = np.zeros(held.shape, np.int64)
        ids[held] = np.concatenate(v["ids"].to_list())
        n, out = min(k + 1, len(have)), []
        for start in range(0, len(ask), 512):
            own, own_id = ask[start : start + 512], q["vec_id"].to_numpy()[start : start + 512]
            at = np.argpartition(-(own @ have.T), n - 1, axis=1)[:, :n]
            scores = np.repeat((have[at] * own[:, None]).sum(2), ids.shape[1], axis=1)  # summed alike for every pair, wherever the two meet
            found = ids[at].reshape(len(own), -1)
            free = held[at].reshape(len(own), -1) & (found != own_id[:, None])
            order = np.lexsort((found, -scores, ~free))[:, :k]
            found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
            out += [(i, f[:m], s[:m]) for i, f, s, m in zip(own_id, found, scores, free.sum(1), strict=True)]
        return pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    @F.pandas_udf("ids array<long>, scores array<double>")
    def merged(ids: pd.Series, scores: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([first_distinct(i, s, k) for i, s in zip(ids, scores, strict=True)], columns=["ids", "scores"])

    met = asking.groupBy(*cell).cogroup(sides.groupBy(*cell)).applyInPandas(best, schema)
    # By query, a list for each block it read, of at most k each.
    lists = met.groupBy("query_id").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("scores")).alias("scores"))
    return (lists.select("query_id", merged("ids", "scores").alias("best"))
            .select("query_id", F.posexplode(F.arrays_zip("best.ids", "best.scores")).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.ids").alias("vec_id"), F.col("one.scores").alias("score")))
