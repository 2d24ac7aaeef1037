"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table written in between, so a
run can be looked at and taken up after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import find_benchmark
from ledgerline.llm.jaccard_join import one_of_each
from ledgerline.llm.jobs import pseudonym_key
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.pseudonyms import pseudonymize
from ledgerline.llm.quality import KEPT_FROM, score_quality
from ledgerline.llm.tokens import tokenizer_file, tokenizer_json
from ledgerline.session import fresh_shared_path
from ledgerline.sources.tables import read_table, spread


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good text than not."""
    scored = score_quality(spread(docs), read_table(spark, sf_dir, "labels"))
    return scored.where(scored.quality_score >= KEPT_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(spread(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no long passage of the benchmark and don't mostly consist of a short item."""
    return find_benchmark(spread(docs), read_table(spark, sf_dir, "benchmark")).where("not leaked").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses."""
    return pseudonymize(spread(docs), pseudonym_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 1024 tokens."""
    return pack(token_pieces(spread(docs), tokenizer_json(tokenizer_file())))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(path := fresh_shared_path(spark, "corpus"))
        docs = spark.read.schema(kept.schema).parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
