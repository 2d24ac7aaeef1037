"""Finding test-set passages in training documents with one Aho-Corasick automaton.

Texts are normalised to words: ASCII letters in lower case, digits and all non-ASCII
characters belong to words, everything else separates them.  A window is ten consecutive
words of a benchmark item, or the whole of a shorter item.  One automaton holds all windows
and reads each document once; what it finds is mapped back to the original text.  A large
benchmark is dealt out to several automata, which read the documents in turn.
"""

from __future__ import annotations

import functools
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_shared_path

WINDOW = 10
#: Benchmark text in one automaton, which takes some hundred bytes of memory for each byte.
AUTOMATON_BYTES = 4_000_000
#: ASCII letters in lower case, separators as spaces; UTF-8 bytes of other characters stay.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

FOUND_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>, leaked boolean"
FOUND_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.bool_()]
HITS_SCHEMA = "row long, starts array<int>, ends array<int>, items array<string>, leaked boolean"


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def joined(found: list[bytes]) -> str:
    """Words as one string with a space before each and at the end; a character stands for a byte."""
    return b"".join([b" ", b" ".join(found), b" "]).decode("latin-1")


def windows(items: Iterable[tuple[str, list[bytes]]], size: int = WINDOW) -> dict[str, list[str]]:
    """Each window's text with the ids of the items (id, words) that contain it."""
    out: dict[str, set[str]] = defaultdict(set)
    for item_id, own in items:
        for i in range(max(1, len(own) - size + 1) if own else 0):
            out[joined(own[i : i + size])].add(item_id)
    return {k: sorted(v) for k, v in out.items()}


def parts(items: Iterable[tuple[str, str | None]], size: int = WINDOW) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items (id, words) in lists of about ``AUTOMATON_BYTES`` of text; long ones in pieces that share no window and miss none."""
    part, total, step = [], 0, max(1, AUTOMATON_BYTES // 100)
    for item_id, text in items:
        own = words(text)
        for i in range(0, max(1, len(own) - size + 1) if own else 0, step):
            piece = own[i : i + step + size - 1]
            length = sum(map(len, piece)) + len(piece)
            if part and total + length > AUTOMATON_BYTES:
                yield part
                part, total = [], 0
            part.append((item_id, piece))
            total += length
    yield part


built: dict[bytes, object] = {}


def automaton(packed: bytes):
    """The automaton of the packed windows; a worker keeps only the last one."""
    import ahocorasick

    if packed not in built:
        built.clear()
        a = ahocorasick.Automaton()
        for window, items in pickle.loads(packed).items():
            a.add_word(window, (len(window), tuple(items)))
        if len(a):
            a.make_automaton()
        built[packed] = a
    return built[packed]


def hits(line: str, a, size: int = WINDOW) -> tuple[list[int], list[int], set[str], bool]:
    """Start and end of the windows found in joined words, their items, and whether they tell of a leak.

    A full window does.  Short items may be in any text, so one does only if it makes up more than half of it.
    """
    starts, ends, items, leaked = [], [], set(), False
    covered: dict[str, list[int]] = {}  # by short item: where its last occurrence ended, and its words so far
    for end, (length, ids) in a.iter(line) if len(line) > 2 and len(a) else ():
        start = end - length + 1
        starts.append(start)
        ends.append(end)
        items.update(ids)
        if not leaked:
            window = line[start : end + 1]
            if window.count(" ") > size:
                leaked = True
            else:
                last = covered.setdefault(window, [0, 0])
                last[1] += line.count(" ", max(start, last[0]) + 1, end + 1)
                last[0] = end
    n_words = line.count(" ") - 1
    return starts, ends, items, leaked or any(2 * n > n_words for _, n in covered.values())


def describe(text: str | None, line: str, found: tuple) -> tuple[int, int, list[str], list[dict], bool]:
    """Words in the text, words inside any window's occurrence, the items, the hit spans in characters, and whether it is a leak."""
    n_words = line.count(" ") - 1 if len(line) > 2 else 0
    first, last, items, leaked = found
    if not len(first):
        return n_words, 0, [], [], False
    starts = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)  # the space before each word, and the last
    mark = np.zeros(len(starts) + 1, np.int64)
    np.add.at(mark, np.searchsorted(starts, first), 1)
    np.add.at(mark, np.searchsorted(starts, last), -1)
    hit = np.cumsum(mark)[:n_words] > 0
    raw = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(raw.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8))).reshape(-1, 2)
    character = np.cumsum(np.concatenate([[0], (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80]))  # characters before each byte
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2)
    spans = [{"start": int(character[edges[i, 0]]), "end": int(character[edges[j - 1, 1]])} for i, j in runs]
    return n_words, int(hit.sum()), sorted(items), spans, leaked


def with_columns(docs: DataFrame, describe_row, given: int = 0) -> DataFrame:
    """``docs`` without its last ``given`` columns, and with what ``describe_row`` tells from the text and those."""
    kept = docs.columns[: len(docs.columns) - given]
    at = kept.index("text")
    added = ["n_words", "n_hit", "items", "spans", "leaked"]

    def find(batches):
        for batch in batches:
            found = [describe_row(*row) for row in zip(*(batch.column(i).to_pylist() for i in (at, *range(len(kept), len(kept) + given))), strict=True)]
            new = [pa.array(x, t) for x, t in zip(list(zip(*found, strict=True)) or [()] * len(added), FOUND_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=[*kept, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema[: len(kept)]) + ", " + FOUND_SCHEMA
    return docs.mapInArrow(find, schema)


def find_hits(rows: DataFrame, sent, size: int) -> DataFrame:
    """What one automaton finds in ``rows`` (``row``, ``text``), for those where it finds anything."""

    def find(batches):
        a = automaton(sent.value)
        for batch in batches:
            found = [(row, *hits(joined(words(text)), a, size)) for row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            found = [(row, s, e, sorted(i), leaked) for row, s, e, i, leaked in found if s]
            types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=["row", "starts", "ends", "items", "leaked"])

    return rows.mapInArrow(find, HITS_SCHEMA)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (``item_id``, ``text``), one row per input row.

    Adds ``n_words``, ``n_hit`` (words inside shared passages), ``items`` (ids as strings, in
    order), ``spans`` (start and end of each passage in characters of the original text) and
    ``leaked`` (whether the passages tell of a leak, see ``hits``); columns of the same names are
    replaced.  A null or wordless text has no words and no hits; an item without words is never
    found.  Every worker gets one part of the benchmark after the other; with more than one, ``docs`` are stored in between.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    sent = [spark.sparkContext.broadcast(pickle.dumps(windows(part, size))) for part in parts(items.toLocalIterator(), size)]
    kept = docs.drop("n_words", "n_hit", "items", "spans", "leaked")
    if len(sent) == 1:
        (only,) = sent

        def look(text):
            line = joined(words(text))
            return describe(text, line, hits(line, automaton(only.value), size))

        return with_columns(kept, look)
    numbered = kept.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path := fresh_shared_path(spark, "numbered-texts"))
    rows = spark.read.schema(numbered.schema).parquet(path)
    found = functools.reduce(DataFrame.unionAll, [find_hits(rows.select("_row", "text"), part, size) for part in sent])
    together = found.groupBy(F.col("row").alias("_row")).agg(
        *[F.flatten(F.collect_list(c)).alias(f"_{c}") for c in ("starts", "ends", "items")], F.max("leaked").alias("_leaked"))
    joint = rows.join(together, "_row", "left").select(*kept.columns, "_starts", "_ends", "_items", "_leaked")
    return with_columns(joint, lambda text, s, e, i, leaked: describe(text, joined(words(text)), (s or [], e or [], set(i or []), bool(leaked))), given=4)
