"""The corpus jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import alignment, credentials, decontamination, jaccard_join, neighbours, packing, periodic, pseudonyms, quality, token_histogram, warc
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.llm.tokens import tokenizer_file, tokenizer_json
from ledgerline.session import fresh_shared_path
from ledgerline.sources.tables import read_table, spread

#: Session setting with the secret for pseudonyms.
PSEUDONYM_KEY = "spark.ledgerline.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret for pseudonyms; a session without one gets a random one, so its pseudonyms can't be linked with those of others."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY).encode()[:64]


def texts(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a check sum of its ids."""
    pieces = packing.token_pieces(texts(spark, tables), tokenizer_json(tokenizer_file()))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Each page as read back from web archives that hold equal payloads once."""
    pages = spread(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    archives = warc.write_archives(pages, fresh_shared_path(spark, "archives"))
    return warc.read_archives(archives).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of(F.col("refers_to")).alias("refers_to"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark(texts(spark, tables), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def context_token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens that fit or remain, for every context limit that matters."""
    return token_histogram.context_totals(token_histogram.length_histogram(texts(spark, tables), tokenizer_json(tokenizer_file())))


def pseudonymous_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linkable pseudonyms."""
    return pseudonyms.pseudonymize(texts(spark, tables), pseudonym_key(spark))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, among all others."""
    vectors = spread(read_table(spark, tables, "embeddings").select("vec_id", "embedding"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labels; the others are held out."""
    third = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, tables, "labels").where(third() != 1)
    scores = score_toxicity(texts(spark, tables), labels)
    return scores.select("doc_id", F.coalesce(third() == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that a document is good text, and whether it would be kept."""
    docs = spread(read_table(spark, tables, "documents"))
    scores = quality.score_quality(docs, read_table(spark, tables, "labels"))
    return scores.select("doc_id", "quality_score", (F.col("quality_score") >= quality.KEPT_FROM).alias("kept"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies, named by the group's smallest id."""
    return jaccard_join.near_duplicates(texts(spark, tables))


def linked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in each document: those that stand alone and those that only their neighbours give away."""
    found = credentials.find_credentials(texts(spark, tables))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "credentials")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, with check sums of all runs and of the text without them."""
    found = periodic.periodic_runs(docs)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short"))))
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.back")).alias("start"), F.col("_longest.length").alias("length"), (-F.col("_longest.short")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.short").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual the matched pairs are."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        aligned = alignment.align_tokens(texts(spark, tables), tokenizer_json(tokenizer_file()), f.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return alignment.with_corpus_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "pair_links"))
