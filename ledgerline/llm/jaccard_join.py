"""Exact near-duplicate search: a join of documents in the metric space of the Jaccard distance.

A document is the set of its five-word shingles; two are linked if their sets have a
similarity of at least 0.75, a distance of at most 0.25.  Regions around pivots keep the search local:

* The pivots are sets of a single shingle.  (Whole documents are poor first pivots: nearly all
  pairs share nothing, so nearly every document is at distance 1 from each of them.)  A document's
  nearest pivots are those of its own shingles, equally near; a fixed order of all shingles, common ones
  last, settles the tie.  How common a shingle is, is counted over all texts.
* A document at the boundary is copied to further regions.  By the triangle inequality a partner
  lacks at most a quarter of its shingles, so they meet in a region among the first quarter, plus one.
* Inside a region documents are again tied to one another only where they share enough regions; those that
  hang together meet in blocks, each text once.

Every comparison then counts the common shingles of whole texts.  Only links that connect something new
are kept, so a group of copies does not become all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected
from ledgerline.session import fresh_shared_path

SHINGLE_WORDS, PERCENT = 5, 75
#: Shingles of at least so many texts count as common; of more than so many, the most common ones.  They only order the pivots; any order gives the same links.
COMMON_FROM, COMMON_SHINGLES = 3, 1_000_000
#: Shingles are counted by their first 44 bits: 12 name one of the groups that are counted by themselves, 32 the shingle in it.
GROUP_BITS, NAME_BITS, UNNAMED = np.uint64(12), np.uint64(32), np.uint64(20)
#: So many shingles are gathered before they are sent on.
GATHERED = 2_000_000
#: Documents in a region that is joined directly, and in a block of a larger one.
SMALL_REGION, BLOCK = 256, 4000
#: Up to so many comparisons, and bare document ids, are sent to the texts; beyond, texts are shuffled to them.
BROADCAST_ROWS, BROADCAST_IDS = 500_000, 5_000_000

ASCII_LOWER = bytes(range(256)).lower()
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit hashes of a text's distinct shingles, sorted; fewer words than ``size`` are one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    size = min(size, len(words))
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(each) - size + 1
    out = np.full(n, size, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = out * FACTOR + each[i : n + i]
        for m in MIX:
            out = (out ^ (out >> np.uint64(33))) * m
    return np.unique(out ^ (out >> np.uint64(33)))


def set_id(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def window(found: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The pivots in whose regions a set has to be: the first of its shingles, rare ones before common ones."""
    if len(common):
        names = found >> UNNAMED
        at = np.minimum(np.searchsorted(common, names), len(common) - 1)
        rank = np.where(common[at] == names, counts[at], 0)
        found = found[np.argsort(rank, kind="stable")]
    return found[: len(found) - -(-PERCENT * len(found) // 100) + 1]


def shingle_counts(docs: DataFrame) -> DataFrame:
    """The names of all shingles that at least ``COMMON_FROM`` texts have, and how many have them; a task counts copies once."""

    def send(gathered: list[np.ndarray]) -> pa.RecordBatch:
        names = np.sort(np.concatenate(gathered)) >> UNNAMED
        groups, starts = np.unique(names >> NAME_BITS, return_index=True)
        parts = [part.astype(np.uint32).tobytes() for part in np.split(names, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int32)), pa.array(parts, pa.binary())], names=["group", "names"])

    def find(batches):
        told: set[int] = set()
        gathered: list[np.ndarray] = []
        many = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = shingles(text)
                if len(found) and (own := set_id(found)) not in told:
                    told.add(own)
                    gathered.append(found)
                    many += len(found)
                    if many >= GATHERED:
                        yield send(gathered)
                        gathered, many = [], 0
        if gathered:
            yield send(gathered)

    def count(group: pa.Table) -> pa.Table:
        names, counts = np.unique(np.frombuffer(b"".join(group["names"].to_pylist()), np.uint32), return_counts=True)
        often = counts >= COMMON_FROM
        first = np.uint64(group["group"][0].as_py()) << NAME_BITS
        return pa.table({"name": (names[often] | first).astype(np.int64), "texts": counts[often].astype(np.int64)})

    return docs.select("text").mapInArrow(find, "group int, names binary").groupBy("group").applyInArrow(count, "name long, texts long")


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The names of the most common shingles of all texts, sorted, and their counts."""
    counted = shingle_counts(docs).withColumn("level", F.floor(8 * F.log2("texts"))).checkpoint()
    least, room = None, COMMON_SHINGLES
    for level, many in sorted(counted.groupBy("level").count().collect(), reverse=True):  # a few hundred levels at most
        if (room := room - many) < 0:
            break
        least = level
    rows = counted.where(F.col("level") >= F.lit(least)).select("name", "texts").toArrow()  # 16 bytes each; as Python rows they would take hundreds
    names, counts = (column.to_numpy() for column in rows.columns)
    order = np.argsort(names)
    return names[order].astype(np.uint64), counts[order]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """For each document the size and id of its set and the pivots of its regions; a task gives a repeated set's pivots once."""
    sent = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def find(batches):
        told: set[int] = set()
        for batch in batches:
            ids, sizes, sets, pivots = batch.column(0), [], [], []
            for doc_id, text in zip(ids.to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = shingles(text)
                own = set_id(found) if len(found) else None
                sizes.append(len(found))
                sets.append(own)
                new = own is not None and doc_id is not None and own not in told  # rows without an id enter no region
                pivots.append(window(found, *sent.value).view(np.int64) if new else None)
                if new:
                    told.add(own)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(pivots, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set", "pivots"])

    return docs.mapInArrow(find, "doc_id long, n_shingles long, set long, pivots array<long>")


def regions(sets: DataFrame) -> DataFrame:
    """``pivot``, ``set`` and its size ``n`` where a region holds different sets, and how many ``members`` it has."""
    rows = sets.where("doc_id is not null and pivots is not null").select("set", F.col("n_shingles").cast("int").alias("n"), F.explode("pivots").alias("pivot"))
    region = Window.partitionBy("pivot")
    shared = rows.withColumn("first", F.min("set").over(region)).withColumn("last", F.max("set").over(region)).where("first <> last")
    return shared.select("pivot", "set", "n").distinct().withColumn("members", F.count("*").over(region))


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs of sets ``a``, ``b`` whose links, and whatever they lead to, cover all links.

    In small regions every pair is counted by the regions it shares.  The last pivot of one of
    two windows comes first in the order, so all that this set has in common with the other shows, and a
    link leaves at most so many of its pivots without the other.  Large regions are tied together whole.
    """
    small = shared.where(F.col("members") <= SMALL_REGION)
    a, b = (small.select("pivot", F.col("set").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    alike = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    pairs = a.join(b, "pivot").where("a < b").where(alike).groupBy("a", "b").agg(F.count("*").alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    least = F.ceil(PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT)) - F.ceil(PERCENT * F.greatest("n_a", "n_b") / 100) + 1
    large = shared.where(F.col("members") > SMALL_REGION)
    ties = large.join(large.groupBy("pivot").agg(F.min("set").alias("b")), "pivot").select(F.col("set").alias("a"), "b")
    return pairs.where(F.col("common") >= least).select("a", "b").unionByName(ties)


def meetings(shared: DataFrame) -> DataFrame:
    """Which sets have to be compared: in each ``meeting``, those of side 1 with those of side 0, or all if there is one side.

    Candidates that hang together meet once, in blocks of about ``BLOCK`` sets.
    """
    tied = connected(candidates(shared))
    tied = tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct())
    blocks = F.ceil(F.col("size") / BLOCK)
    own, other = F.col("own"), F.col("other")
    return (tied.join(tied.groupBy("root").agg(F.count("*").alias("size")), "root")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select(F.xxhash64("root", F.least(own, other), F.greatest(own, other)).alias("meeting"), (own > other).cast("int").alias("side"), F.col("node").alias("set")))


def linked(rows: Iterable[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links between the sets (side, id, shingles) of a meeting that connect what no link before has; side 0 comes first."""
    rows = iter(rows)
    left: list[tuple[int, np.ndarray]] = []
    right: Iterable[tuple[int, np.ndarray]] = left
    for side, own, found in rows:
        if side:
            right = chain([(own, found)], ((o, f) for _, o, f in rows))
            break
        left.append((own, found))
    if not left:
        return
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    sizes = np.array([len(f) for _, f in left])
    values, owners = np.concatenate([f for _, f in left]), np.repeat(np.arange(len(left)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    for own, found in right:
        start, stop = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
        many = stop - start
        places = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
        both = np.bincount(owners[places], minlength=len(left))
        for i in np.flatnonzero(100 * both >= PERCENT * (sizes + len(found) - both)):
            a, b = top(own), top(left[i][0])
            if a != b:
                root[a] = b
                yield own, left[i][0]


def compare(docs: DataFrame, sets: DataFrame, met: DataFrame) -> DataFrame:
    """The links ``a``, ``b`` found in all meetings, from the texts of one document for each set."""
    holder = sets.where("doc_id is not null and set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    wanted = met.join(holder, "set").checkpoint()
    if (many := wanted.count()) <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    elif many <= BROADCAST_IDS:  # only texts that have to be compared are shuffled
        docs = docs.join(F.broadcast(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = (docs.join(wanted, "doc_id").select("meeting", "side", "set", "text")
            .repartition("meeting").sortWithinPartitions("meeting", "side"))

    def find(batches):
        def read():
            for batch in batches:
                for meeting, side, own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found = shingles(text)
                    if set_id(found) == own:  # documents that share an id may have other texts
                        yield meeting, side, own, found

        def by_meeting():
            row = next(rows := read(), None)
            while row:
                now = row[0]

                def members():
                    nonlocal row
                    while row and row[0] == now:
                        yield row[1:]
                        row = next(rows, None)

                yield from linked(own := members())
                for _ in own:
                    pass

        links = list(by_meeting())  # fewer than sets in this task
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.mapInArrow(find, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.  A text
    without words is linked with nothing, and neither is a row without ``doc_id``, whose
    component is null.  Repeated rows are copies like others.  Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spark = docs.sparkSession
    found = shingle_sets(docs)
    kept = found.drop("pivots")  # they are many, and made again where they are dealt to their regions
    kept.write.parquet(path := fresh_shared_path(spark, "shingle-sets"))
    sets = spark.read.schema(kept.schema).parquet(path)
    links = compare(docs, sets, meetings(regions(found).checkpoint()))
    least = sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"))
    grouped = least.join(connected(links).withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    label = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component")), "root").select("set", "component")
    return (sets.select("doc_id", "n_shingles", "set").join(label, "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    Columns stay as they are.  Rows that repeat an id with the same text stay once; rows without
    an id belong to no group and stay, repeated ones once.
    """
    ids = (near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
           .agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("first")))
    # Nearly all texts stay and have an id of their own; only the ids of the others are sent to the texts.
    others = ids.where("not first or rows > 1").select("doc_id", F.col("first").alias("_first")).checkpoint()
    if others.count() <= BROADCAST_IDS:
        others = F.broadcast(others)
    rows = docs.join(others, "doc_id", "left")
    repeated = rows.where("_first or doc_id is null").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return rows.where("_first is null and doc_id is not null").select(*docs.columns).unionByName(repeated.select(*docs.columns))
