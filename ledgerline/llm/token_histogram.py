"""Exact token totals for every context limit, from one histogram of document lengths.

Documents are counted by their encoded length.  Suffix sums over that histogram then tell,
for each length taken as a context limit, how many documents fit, which share of documents is no
longer, how many tokens there are in all, and how many stay if longer documents are cut there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder

#: Lengths are put into this many ranges for the running sums.
RANGE = 4096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` encoded so long; null and empty texts have 0 tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def lengths(batches):
        encode = encoder(sent.value).encode
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(encode(t)) // 4 for t in batch.column(0).to_pylist()], pa.int64())], names=["n_tokens"])

    return docs.select(F.col("text").cast("string")).mapInArrow(lengths, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, taken as a context limit.

    ``documents`` have exactly that length and ``documents_within`` no more; ``quantile`` is the
    latter's share of all.  ``tokens_within`` are the tokens of documents that fit, and
    ``tokens_truncated`` all that remain if every document is cut to the limit.  An empty
    histogram gives no rows.
    """
    block = F.floor(F.col("n_tokens") / RANGE)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    # Two levels, so that no task has to sum over all lengths: within a range, then over ranges.
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    over = Window.orderBy("block")  # one row per range of lengths
    everything = over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", (F.sum("d").over(over) - F.col("d")).alias("d_before"), (F.sum("t").over(over) - F.col("t")).alias("t_before"), F.sum("d").over(everything).alias("d_all"))
    within = Window.partitionBy("block").orderBy("n_tokens")
    return (rows.join(blocks, "block")
            .withColumn("documents_within", F.col("d_before") + F.sum("documents").over(within))
            .withColumn("tokens_within", F.col("t_before") + F.sum("tokens").over(within))
            .select("n_tokens", "documents", "documents_within", (F.col("documents_within") / F.col("d_all")).alias("quantile"), "tokens_within",
                    (F.col("tokens_within") + (F.col("d_all") - F.col("documents_within")) * F.col("n_tokens")).alias("tokens_truncated")))
