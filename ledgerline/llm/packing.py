"""Packing documents into as few fixed-length training sequences as possible.

The scheme is linear grouping.  Piece lengths are whole numbers up to the sequence length, so
a histogram of them, whose size does not depend on the corpus, holds all that the plan needs:

1. large lengths are put into groups of equal cardinality and rounded up to the group's largest;
2. with so few sizes left, a linear programme over whole configurations of a sequence (columns
   generated by a knapsack) says how often to use which configuration;
3. actual lengths take the places of the rounded ones;
4. small pieces, and those for the smallest place of each configuration, go by best fit into the
   remaining room.

The plan says, for runs of pieces of one length, where they go.  Pieces are numbered within
their length by the task that makes them, so each one's place follows from small counts, and
the token ids are neither sorted nor shuffled.  Documents never pass through the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder
from ledgerline.session import fresh_shared_path

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
PLAN_SCHEMA = "plan_length long, first long, n long, first_sequence long, offset long"
#: Ways of grouping that are tried: the number of groups, and the part of a sequence above which a length is large.
GROUPINGS = (64, 4), (128, 3)
#: Texts that a worker holds as tokens at a time.
TEXTS_AT_ONCE = 1_000
#: Counts by task and length (some 30 bytes each) are broadcast up to this many.
MAX_BROADCAST_COUNTS = 2_000_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, sequence_length: int = 1024) -> DataFrame:
    """One row per piece of each document: its token ids (little-endian unsigned 32-bit), place and length.

    A document is its tokens and ``end_id``; a null text counts as empty.  Only a document of
    more than ``sequence_length`` ids is cut, into full pieces behind a first one that may be
    shorter.  ``tokenizer`` is the tokenizer's JSON text.  Repeated rows are packed each for
    itself; columns other than ``doc_id`` and ``text`` are not used.  ``nth`` numbers, from 0,
    the pieces of one length that the same ``task`` made.
    """
    end = np.array([end_id], "<u4").tobytes()
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = 4 * sequence_length

    def cut(batches):
        encode = encoder(sent.value).encode
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text) + end
                at, stop, piece = 0, len(ids) % width or width, 0
                while at < len(ids):
                    part = ids[at:stop]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part, task, made[len(part)]))
                    made[len(part)] += 1
                    at, stop, piece = stop, stop + width, piece + 1
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of one sequence, each with how often to use it, that nearly cover the demand for the sizes.

    Solves the relaxed problem by column generation and rounds its counts down.
    """
    k = len(sizes)
    columns = np.diag((capacity // sizes).astype(float))
    most = capacity // int(sizes.min())
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(40 * k):
        used = np.linalg.solve(columns, demand)
        price = np.linalg.solve(columns.T, np.ones(k))
        best, taken = np.zeros(capacity + 1), []
        for _ in range(most):
            value = np.where(room >= 0, best[np.maximum(room, 0)] + price[:, None], 0.0)
            taken.append(np.where(value.max(0) > best + 1e-12, value.argmax(0), -1))
            best = np.maximum(best, value.max(0))
        if best[capacity] <= 1 + 1e-7:
            break
        new, left = np.zeros(k), capacity
        for choice in reversed(taken):
            if choice[left] >= 0:
                new[choice[left]] += 1
                left -= sizes[choice[left]]
        change = np.linalg.solve(columns, new)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(ratio.argmin())] = new
    return [(columns[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(np.linalg.solve(columns, demand)) if n >= 1]


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where to put ``histogram[length]`` pieces of each length, as runs, by the grouping that needs the fewest sequences.

    A run (length, first, n, first_sequence, offset) puts the pieces number ``first`` to
    ``first + n - 1`` of that length into consecutive sequences, each at ``offset``.
    """
    plans = [grouped_plan(histogram, capacity, *grouping) for grouping in GROUPINGS]
    return min(plans, key=lambda plan: max((first + n for _, _, n, first, _ in plan), default=0))


def grouped_plan(histogram: dict[int, int], capacity: int, n_groups: int, small_part: int) -> list[tuple[int, int, int, int, int]]:
    """The plan with ``n_groups`` groups of the lengths above ``capacity // small_part``; see ``packing_plan``."""
    left = {length: n for length, n in histogram.items() if n}
    placed: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs of sequences that have it
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], n, sequence, offset))
        placed[length] += n
        left[length] -= n

    if full := left.get(capacity):
        put(capacity, full, 0, 0)
        sequences = full
    large = sorted(length for length in left if capacity // small_part < length < capacity)
    if large:
        ends = np.cumsum([left[length] for length in large], dtype=object)
        share = -(-int(ends[-1]) // n_groups)
        groups: list[list[list[int]]] = []  # runs [length, n] by group, the largest lengths last
        for length, end in zip(large, ends, strict=True):
            at = int(end) - left[length]
            while at < end:
                if at >= share * len(groups):
                    groups.append([])
                n = min(int(end), share * len(groups)) - at
                groups[-1].append([length, n])
                at += n
        merged: dict[int, list[list[int]]] = defaultdict(list)  # one common length can fill several groups
        for g in groups:
            merged[g[-1][0]] += g
        sizes = np.array(list(merged))
        demand = np.array([sum(n for _, n in runs) for runs in merged.values()], float)
        for counts, n_sequences in configurations(sizes, demand, capacity):
            slots = [merged[int(sizes[i])] for i in np.flatnonzero(counts)[::-1] for _ in range(counts[i])]
            slots = slots[: max(1, len(slots) - 1)]  # the smallest place closes the sequence: best fit fills it
            done = 0
            n_sequences = min([n_sequences, *(sum(n for _, n in merged[int(sizes[i])]) // int(counts[i]) for i in np.flatnonzero(counts))])
            taken = []  # by slot: the runs that fill it over all these sequences
            for runs in slots:
                need, own = n_sequences, []
                while need:
                    n = min(need, runs[-1][1])
                    own.append([runs[-1][0], n])
                    runs[-1][1] -= n
                    need -= n
                    if not runs[-1][1]:
                        runs.pop()
                taken.append(own[::-1])
            while done < n_sequences:
                n = min(own[-1][1] for own in taken)
                offset = 0
                for own in taken:
                    put(own[-1][0], n, sequences + done, offset)
                    offset += own[-1][0]
                    own[-1][1] -= n
                    if not own[-1][1]:
                        own.pop()
                free[capacity - offset].append((sequences + done, n))
                done += n
            sequences += n_sequences
    for length in sorted(left, reverse=True):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                each = capacity // length
                n = max(1, left[length] // each)
                free[capacity].append((sequences, n))
                sequences += n
                continue
            first, n = free[room].pop()
            n_used = min(n, left[length])
            if n_used < n:
                free[room].append((first + n_used, n - n_used))
            put(length, n_used, first, capacity - room)
            free[room - length].append((first, n_used))
    return plan


def pack(pieces: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Give each row of ``pieces`` its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length`` (1 to ``sequence_length``), ``task`` and ``nth`` as ``token_pieces``
    gives them; its other columns are kept.  Sequences have no gaps from offset 0 on and no piece
    is cut again.  The pieces are written to the shared folder once, as they are read twice.  An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces.write.parquet(path := fresh_shared_path(spark, "pieces"))
    pieces = spark.read.schema(pieces.schema).parquet(path)
    counts = pieces.groupBy("length", "task").count()
    lengths = counts.groupBy("length").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("tasks")).collect()  # one row per length
    plan = spark.createDataFrame(packing_plan({r.length: r.n for r in lengths}, sequence_length), PLAN_SCHEMA)
    before = counts.select("length", "task", (F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")).alias("before"))
    if sum(r.tasks for r in lengths) <= MAX_BROADCAST_COUNTS:
        before = F.broadcast(before)
    numbered = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("before") + F.col("nth"))
    found = (F.col("length") == F.col("plan_length")) & F.col("nth").between(F.col("first"), F.col("first") + F.col("n") - 1)
    return (numbered.join(F.broadcast(plan), found)  # the plan grows with the sequence length, not with the pieces
            .select(*[c for c in pieces.columns if c not in ("task", "nth")], (F.col("first_sequence") + F.col("nth") - F.col("first")).alias("sequence_id"), "offset"))
