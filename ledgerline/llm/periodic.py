"""Passages of a text that repeat themselves back to back, found while its words are appended.

A run is a stretch of words in which each word equals the one a period before, over at least
two periods.  Such a run holds, in the part that has a copy behind it, a whole block of 2^k
words that begins at a multiple of 2^k, with a period between about twice and four times
the block's length.  So every completed block becomes a catcher: when its words appear again
at a fitting distance, that distance may be a period.  How far the two copies agree
backwards tells where a square would begin and when it will be complete; at that word they are
compared.  A square found grows into a run until a word breaks the period.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Blocks are told apart by polynomial sums modulo a prime; each square is then compared word by word.
PRIME, BASE = (1 << 61) - 1, 0x1D0C_35B9_72E4_6A8F % ((1 << 61) - 1)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT_DDL = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"


def periods_caught(size: int) -> tuple[int, int]:
    """Smallest and largest period that catchers of blocks of ``size`` words look for."""
    return (1 if size == 2 else 2 * size - 1), 4 * size - 2


def find_runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run of at least ``shortest`` words (4 or more) and two periods."""
    numbers: dict[str, int] = {}
    ids: list[int] = []
    total, sums = 0, [0]  # of the words before each place
    powers = {2: BASE * BASE % PRIME}
    pairs: dict[int, int] = {}
    # Block size -> content of a block -> where the latest such block ended, and that end -> the end of the one before.
    catchers, earlier = {2: pairs}, {2: {}}
    growing: dict[int, int] = {}  # period -> start of a run that still goes on
    expected: dict[int, int] = {}  # period -> first word that agreed with the one a period before
    due: dict[int, list[tuple[int, int]]] = {}  # word at which a square would be complete -> (period, first)
    found = []

    def agree(first: int, end: int, period: int) -> bool:
        power = pow(BASE, end - first, PRIME)
        return (sums[end] - sums[end - period] - (sums[first] - sums[first - period]) * power) % PRIME == 0

    def agreed_since(first: int, period: int, most: int) -> int:
        """The earliest word from which on all words before ``first`` agree with those a period earlier."""
        low, high = 0, min(most, first - period)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if agree(first - middle, first, period) else (low, middle - 1)
        return first - low

    def expect(at: int, size: int, end: int | None) -> None:
        """Take up the distances from word ``at`` to equal blocks, the latest of which ended at ``end``, as possible periods."""
        least, most = periods_caught(size)
        while end is not None and (period := at + 1 - end) <= most:
            # Two or more periods of a run that is known are no period of their own.
            if period >= least and not any(period % p == 0 and start <= end - size for p, start in growing.items()):
                if period not in expected or not agree(expected[period], at + 1, period):
                    first = expected[period] = agreed_since(at + 1 - size, period, size)
                    due.setdefault(max(at, first + period - 1), []).append((period, first))
            end = earlier[size].get(end)

    before = 0
    for at, word in enumerate(words):
        number = numbers.get(word)
        if number is None:
            number = numbers[word] = len(numbers) + 1
        ids.append(number)
        total = (total * BASE + number) % PRIME
        sums.append(total)
        if growing:
            for period in [p for p in growing if ids[at - p] != number]:
                found.append((growing.pop(period), at, period))
        pair = before << 32 | number
        end = pairs.get(pair)
        if end is not None:
            if at + 1 - end <= 6:
                expect(at, 2, end)
            size = 4
            while size in catchers:  # a larger block ends in a smaller one, so it can't appear again without it
                larger = catchers[size].get((total - sums[at + 1 - size] * powers[size]) % PRIME)
                if larger is None:
                    break
                expect(at, size, larger)
                size *= 2
        if at in due:
            for period, first in due.pop(at):
                if agree(first, at + 1, period) and ids[first:at + 1] == ids[first - period:at + 1 - period]:
                    growing[period] = first - period
                if expected.get(period) == first:
                    del expected[period]
        if at & 1:
            if end is not None:
                earlier[2][at + 1] = end
            pairs[pair] = at + 1
            size = 4
            while not (at + 1) % size:
                if size not in catchers:
                    catchers[size], earlier[size], powers[size] = {}, {}, pow(BASE, size, PRIME)
                content = (total - sums[at + 1 - size] * powers[size]) % PRIME
                if content in catchers[size]:
                    earlier[size][at + 1] = catchers[size][content]
                catchers[size][content] = at + 1
                size *= 2
        before = number
    found += [(start, len(words), period) for period, start in growing.items()]
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        if end - start >= max(shortest, 2 * period):
            smallest[start, end] = min(period, smallest.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(at, first)]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text of each row of ``docs``.

    Words are what white space (blanks, tabs, line breaks) parts, numbered from 0; they are equal
    only if all their characters are.  ``runs`` (start, length, smallest period, in words) come by
    start, then period, and can overlap.  ``collapsed`` keeps, joined by single blanks, the words
    that no run holds after its first period.  Null and empty texts have no runs and an empty
    collapsed text; repeated rows are treated each for itself; an empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are not used.
    """

    def search(batches):
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text or "")
                own = find_runs(words, shortest)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                texts.append(" ".join(collapse(words, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, RESULT_DDL)
