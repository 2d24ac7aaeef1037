"""Which tokens of two tokenizers cover the same bytes of a text, and how usual each such pair is.

Both token sequences of a text are lists of byte ends.  Where tokens match one to one, the two
lists agree at a constant shift of their indexes.  The aligner probes along that diagonal with
growing steps and jumps over the whole stretch that agrees; where it ends, it advances the
list that is behind until the ends meet again, which gives an irregular group and a new shift.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_shared_path

RESULT_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, pair_links array<int>"
ARROW_TYPES = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
#: How byte-level tokenizers cut a text before they merge bytes, and texts on which all libraries agree how to.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN, LONG_WORD = re.compile("[ -~\n\t\u00C0-\u017F]*"), 1000
#: Documents whose results a worker holds at a time.
ROWS = 500
#: At most so many of the most frequent pairs are broadcast; the others are joined by a shuffle.
FREQUENT_PAIRS = 250_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order for U+0100 and on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TwoTokenizers:
    """Encodes texts, each led by a blank, with a byte-level and a piece tokenizer.

    Plain Latin texts are encoded by tiktoken from the same byte-level vocabulary, which gives the
    same ids in a fifth of the time; others, on whose white space and letters the libraries may
    differ, and very long words by the tokenizer itself.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True  # in a text their strings are plain text
        alphabet = byte_alphabet()
        self.a_bytes = {i: bytes(alphabet[c] for c in token) for token, i in self.a.get_vocab().items() if alphabet.keys() >= set(token) and not token.startswith("<|")}
        self.a_ranks = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={token: i for i, token in self.a_bytes.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = dict(enumerate(bytes.fromhex(p[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces))
        self.tables = [[known.get(i, b"") for i in range(max(known) + 1)] for known in (self.a_bytes, self.b_bytes)]
        self.lengths = [np.array(list(map(len, table))) for table in self.tables]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers; None without text or if either loses some of its bytes."""
        if not text:
            return None
        led = " " + text
        plain = PLAIN.fullmatch(text) and max(map(len, text.split(" "))) < LONG_WORD
        a = self.a_ranks.encode_ordinary(led) if plain else self.a.encode(led, add_special_tokens=False).ids
        b, whole, found = self.b.encode(text), led.encode(), []
        for ids, table, lengths in zip((a, b), self.tables, self.lengths, strict=True):
            if b"".join(map(table.__getitem__, ids)) != whole:
                return None
            ids = np.array(ids, np.int64)
            found += [ids, np.cumsum(lengths[ids])]
        return tuple(found)


@functools.lru_cache(maxsize=1)
def tokenizers(byte_level_json: str, piece_model: bytes) -> TwoTokenizers:
    """The worker's tokenizers; Spark reuses workers, so they serve all tasks of one worker."""
    return TwoTokenizers(byte_level_json, piece_model)


def agreeing(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends agree from ``a[i]`` and ``b[j]`` on at their present shift."""
    most, known, step = min(len(a) - i, len(b) - j), 0, 4
    while known < most and a[i + known:i + min(known + step, most)] == b[j + known:j + min(known + step, most)]:
        known = min(known + step, most)
        step *= 2
    while step > 1 and known < most:  # the last step went too far: halve it
        step //= 2
        if known + step <= most and a[i + known:i + known + step] == b[j + known:j + known + step]:
            known += step
    return known


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Link two lists of byte ends with the same last end: the indexes, in order, of tokens that share bytes."""
    i = j = 0
    runs: list[int] = []  # (i, j, n): n links in a row from ``a[i]`` and ``b[j]`` on
    while i < len(a):
        if a[i] == b[j]:  # a stretch of groups of one token each
            n = agreeing(a, b, i, j)
            runs += i, j, n
            i, j = i + n, j + n
            continue
        over = 1
        while over:  # an irregular group, up to the next end of both
            runs += i, j, 1
            over = a[i] - b[j]
            i += over <= 0
            j += over >= 0
    first_a, first_b, n = np.array(runs).reshape(-1, 3).T
    at = np.arange(n.sum())
    before = np.cumsum(n) - n
    return np.repeat(first_a - before, n) + at, np.repeat(first_b - before, n) + at


def groups_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """The ids by group: commas part the ids of one side, ``|`` the sides and ``;`` the groups.

    ``last_a`` and ``last_b`` are the indexes of the last token of each group.
    """
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    before_a = np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))  # ids of b in earlier groups
    before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    ids[np.arange(len(a)) + before_a], ids[np.arange(len(b)) + before_b] = a, b
    signs[last_a + before_a[last_a]], signs[last_b + before_b[last_b]] = ord("|"), ord(";")
    digits = decimals(1 << int(ids.max()).bit_length())[ids]
    digits[:, -1] = signs
    return digits[digits > 0].tobytes()[:-1]


@functools.lru_cache(maxsize=32)
def decimals(n: int) -> np.ndarray:
    """The numbers below ``n`` as rows of ASCII digits, filled up with zero bytes, of which there is at least one."""
    width = len(str(n)) + 1
    return np.arange(n).astype(f"S{width}").view(np.uint8).reshape(n, width)


def aligned(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[int, bytes, np.ndarray]:
    """Number of groups, the groups as text (see ``groups_text``), and ``id_a << 32 | id_b`` of every link, a pair of tokens that share bytes."""
    linked_a, linked_b = align(a_ends.tolist(), b_ends.tolist())
    closing = a_ends[linked_a] == b_ends[linked_b]
    text = groups_text(a, b, linked_a[closing], linked_b[closing])
    return int(closing.sum()), text, a[linked_a] << 32 | b[linked_b]


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Both tokenizations of each row of ``docs``, grouped where tokens of both end together.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links (pairs of
    tokens that share bytes), the ``groups`` as text (see ``aligned``), the distinct
    ``pairs`` of linked ids (``id_a << 32 | id_b``) and how often each is linked.  Texts are
    encoded with a blank before them and without special tokens.  Null and empty texts, and
    those of which a tokenizer loses bytes, have no tokens.  Repeated rows are aligned each for
    itself; an empty table gives an empty result; columns other than ``doc_id`` and ``text``
    are not used.
    """
    sent = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def rows(texts):
        both = tokenizers(*sent.value)
        for text in texts:
            tokens = both.encode(text)
            if tokens is None:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_groups, groups, linked = aligned(*tokens)
            pairs, links = np.unique(linked, return_counts=True)
            yield len(tokens[0]), len(tokens[2]), n_groups, len(linked), groups, pairs, links

    def encode(batches):
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            columns = zip(*rows(batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, ARROW_TYPES[1:], strict=True))],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "pair_links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, RESULT_DDL)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair``, its ``count`` of documents, and whether no other pair of the same first id has more (``best``).

    ``linked`` has one row per document and ``pair`` in it.
    """
    counts = linked.groupBy("pair").count()
    counts.write.parquet(path := fresh_shared_path(linked.sparkSession, "token_pairs"))
    counts = linked.sparkSession.read.schema(counts.schema).parquet(path).withColumn("id_a", F.shiftright("pair", 32))
    most = counts.groupBy("id_a").agg(F.max("count").alias("most"))  # one row per id of the vocabulary
    return counts.join(F.broadcast(most), "id_a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def with_corpus_counts(docs: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add how usual the links of each document are in the corpus to a result of ``align_tokens``.

    The count of an id pair is the number of documents that hold it linked.  ``n_best`` are the
    links whose count no other pair of their first id exceeds, ``count_sum`` the counts summed
    over all links.  ``pairs`` and ``pair_links`` are dropped, other columns kept.  The
    documents are written to the shared folder once, as they are read several times.
    """
    spark: SparkSession = docs.sparkSession
    docs.write.parquet(path := fresh_shared_path(spark, "aligned"))
    stored = spark.read.schema(docs.schema).parquet(path).withColumn("_row", F.monotonically_increasing_id())
    links = stored.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("_link")).select("_row", F.col("_link.pairs").alias("pair"), F.col("_link.pair_links").alias("links"))
    rated = pair_counts(links.select("pair"))
    # Pairs in more than this many documents are few enough to broadcast, whatever the corpus; no other pair is a hot key.
    usual = (rated.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]) // frequent_pairs
    frequent = F.broadcast(rated.where(F.col("count") > usual))
    rest = links.join(frequent.select("pair"), "pair", "left_anti").join(rated.where(F.col("count") <= usual), "pair")
    sums = (links.join(frequent, "pair").unionByName(rest).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")))
    kept = [c for c in stored.columns if c not in ("_row", "pairs", "pair_links")]
    return stored.join(sums, "_row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
