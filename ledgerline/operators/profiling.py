"""Profiling and statistics of the master table.

Every function returns a small DataFrame computed on the executors; fact lines are never
collected.  Scalars such as histogram bounds are Spark scalar subqueries.  Exact
quantiles of money come from sorted counts (``quantiles.py``); clamped margins have few
different values, so Spark's ``percentile`` aggregate holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.functions.picking import row_fingerprint
from ledgerline.operators.metrics import margin_pct, profit, revenue
from ledgerline.operators.quantiles import QUARTILES, exact_quantiles
from ledgerline.schema import CORRELATION_COLUMNS, MASTER_COLUMNS, NUMERIC_PROFILE_COLUMNS, VALUE_COUNT_COLUMNS

MARGIN_CLAMP = 100
HIGH_DISCOUNT = "0.30"
HISTOGRAM_BINS = 50
SAMPLE_SIZE = 3000
SAMPLE_SEED = 42


def master_order(columns: list[str] = MASTER_COLUMNS, descending: bool = False) -> list[Column]:
    """Master order: Year, Order_Date (NULL last), then the other columns ascending, NULL last."""
    keys = ["Year", "Order_Date"] + [c for c in columns if c not in ("Year", "Order_Date")]
    if descending:
        return [F.col(k).desc_nulls_first() for k in keys]
    return [F.col(k).asc_nulls_last() for k in keys]


def preview_rows(master: DataFrame, head: int = 10, tail: int = 5) -> DataFrame:
    """First ``head`` and last ``tail`` lines in master order (two top-k scans, no full sort)."""
    cols = [c for c in master.columns]
    first = master.orderBy(*master_order(cols)).limit(head)
    last = master.orderBy(*master_order(cols, descending=True)).limit(tail)
    h = first.withColumn("Position", F.row_number().over(Window.orderBy(*master_order(cols))))
    t = last.withColumn("Position", F.row_number().over(Window.orderBy(*master_order(cols))))
    out = h.withColumn("Part", F.lit("head")).unionByName(t.withColumn("Part", F.lit("tail")))
    return out.select("Part", F.col("Position").cast("int"), *cols)


def missing_value_summary(df: DataFrame) -> DataFrame:
    """Columns with NULLs: count and share of lines, highest share first (one scan)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("__n", cols, "Column", "Missing_Count")
    return long.where(F.col("Missing_Count") > 0).select(
        "Column", F.col("Missing_Count").cast("bigint"),
        pct_of(F.col("Missing_Count"), F.col("__n")).alias("Missing_Pct"),
    ).orderBy(F.desc("Missing_Pct"), "Column")


def _long_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(Column, v) pairs with every numeric column as double, NULLs dropped."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], columns, "Column", "v").where(F.col("v").isNotNull())


def describe_numeric(df: DataFrame, columns: list[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per numeric column."""
    long = _long_numeric(df, columns)
    stats = long.groupBy("Column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "Column string")
    out = names.join(stats, "Column", "left").join(exact_quantiles(long, "Column", "v"), "Column", "left")
    return out.select(
        "Column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def value_counts(df: DataFrame, columns: list[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency of each non-NULL value per categorical column, most frequent first."""
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot([], columns, "Column", "Value")
    g = long.where(F.col("Value").isNotNull()).groupBy("Column", "Value").agg(F.count(F.lit(1)).alias("Count"))
    return g.orderBy("Column", F.desc("Count"), "Value")


def category_margin(master: DataFrame) -> DataFrame:
    g = master.where(F.col("Category").isNotNull()).groupBy("Category").agg(
        revenue().alias("Revenue"), profit().alias("Profit"))
    return g.withColumn("Margin_Pct", margin_pct(F.col("Profit"), F.col("Revenue"))).orderBy(
        F.desc("Revenue"), "Category")


def clamped(c: Column, lo: float = -MARGIN_CLAMP, hi: float = MARGIN_CLAMP) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest``/``least`` would turn it into a bound)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def clipped_margin_stats(master: DataFrame) -> DataFrame:
    v = clamped(F.col("Profit_Margin_Pct").cast("double"))
    return master.select(v.alias("v")).agg(F.avg("v").alias("Mean"), F.median("v").cast("double").alias("Median"))


def margin_histogram(master: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over the clamped margins' own range; the last bin includes the max."""
    vals = master.select(clamped(F.col("Profit_Margin_Pct").cast("double")).alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    lo = bounds.select(F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))).scalar()
    hi = bounds.select(F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))).scalar()
    w = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("v") - lo) / w).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("Bin")).agg(F.count(F.lit(1)).alias("Count"))
    grid = master.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("Bin"))
    out = grid.where(lo.isNotNull()).join(counts, "Bin", "left")
    return out.select(
        "Bin", (lo + (F.col("Bin") - 1) * w).alias("Lo"), (lo + F.col("Bin") * w).alias("Hi"),
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
    )


def margin_box_stats(master: DataFrame, by: str = "Category") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of margins within +-100, per group."""
    m = F.col("Profit_Margin_Pct").cast("double")
    # Margins within the bounds have 2 places, so a group has at most 20,001 of them however many lines there are.
    vals = master.where(F.col(by).isNotNull() & m.between(-MARGIN_CLAMP, MARGIN_CLAMP)).groupBy(by, m.alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    q = vals.groupBy(by).agg(F.percentile("v", QUARTILES, F.col("n")).alias("q")).select(
        by, F.col("q")[0].alias("Q1"), F.col("q")[1].alias("Median"), F.col("q")[2].alias("Q3"))
    q = q.withColumn("flo", F.col("Q1") - 1.5 * (F.col("Q3") - F.col("Q1"))).withColumn(
        "fhi", F.col("Q3") + 1.5 * (F.col("Q3") - F.col("Q1")))
    # No value lies between a fence and its whisker, so "outside the whiskers" is "outside the fences".
    w = vals.join(q, by).groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("flo"), F.col("v"))).alias("Whisker_Lo"),
        F.max(F.when(F.col("v") <= F.col("fhi"), F.col("v"))).alias("Whisker_Hi"),
        F.sum(F.when((F.col("v") < F.col("flo")) | (F.col("v") > F.col("fhi")), F.col("n")).otherwise(0)).alias("Outliers"),
    )
    return q.join(w, by).select(
        by, "Q1", "Median", "Q3", "Whisker_Lo", "Whisker_Hi", F.col("Outliers").cast("bigint")
    ).orderBy(F.desc("Median"), by)


def pearson(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if undefined."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # A constant column is detected exactly: rounding residue must not pass for variance.
    both = x.isNotNull() & y.isNotNull()
    varies = (F.min(F.when(both, x)) < F.max(F.when(both, x))) & (F.min(F.when(both, y)) < F.max(F.when(both, y)))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(master: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Lower triangle of pairwise-complete Pearson correlations, one aggregate pass."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    agg = master.agg(*[F.struct(F.lit(a).alias("Col_A"), F.lit(b).alias("Col_B"), pearson(a, b).alias("Corr")).alias(
        f"p{i}") for i, (a, b) in enumerate(pairs)])
    return agg.select(F.explode(F.array(*agg.columns)).alias("p")).select("p.*")


def correlations_with_sales(master: DataFrame, target: str = "Sales",
                            columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    agg = master.agg(*[F.struct(F.lit(c).alias("Column"), F.round(pearson(c, target), 3).alias("Corr")).alias(f"p{i}")
                       for i, c in enumerate(columns)])
    out = agg.select(F.explode(F.array(*agg.columns)).alias("p")).select("p.*")
    return out.orderBy(F.desc_nulls_last("Corr"), "Column")


def discount_margin_sample(master: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, lines) distinct lines, chosen by a seeded hash of each line's values.

    ``orderBy(hash).limit(n)`` is a top-k: each task keeps its n smallest hashes, so the
    sample is independent of partitioning and no full sort happens.
    """
    cols = master.columns
    picked = master.withColumn("__h", row_fingerprint(cols, seed, "sample")).orderBy("__h", *cols).limit(n)
    return picked.select(
        "Category", "Discount",
        clamped(F.col("Profit_Margin_Pct")).cast("decimal(18,2)").alias("Margin"))


def _performance_frame(master: DataFrame) -> DataFrame:
    """One aggregate pass: revenue per Year, Category, Region, Segment and in total."""
    keys = ["Year", "Category", "Region", "Customer_Segment"]
    loss = F.count_if(F.col("Profit") < 0)
    high = F.avg(F.when(F.col("Discount") >= F.lit(HIGH_DISCOUNT).cast("decimal(5,2)"),
                        F.col("Profit_Margin_Pct").cast("double")))
    return master.groupingSets([[], *[[k] for k in keys]], *keys).agg(
        F.sum("Sales").alias("rev"), F.sum("Profit").alias("prof"), F.count(F.lit(1)).alias("n"),
        loss.alias("loss"), high.alias("high"), F.grouping_id().alias("gid"))


def _arg(key: str, gid: int, largest: bool) -> Column:
    sel = (F.col("gid") == gid) & F.col(key).isNotNull()
    rank = F.struct(-F.col("rev") if largest else F.col("rev"), F.col(key))
    return F.min_by(F.when(sel, F.col(key)), F.when(sel, rank))


# grouping_id of each single-key set over keys (Year, Category, Region, Customer_Segment).
_GID = {"Year": 7, "Category": 11, "Region": 13, "Customer_Segment": 14, "total": 15}


def _performer_columns() -> list[Column]:
    return [
        _arg("Year", _GID["Year"], True).alias("Best_Year"),
        _arg("Year", _GID["Year"], False).alias("Worst_Year"),
        _arg("Category", _GID["Category"], True).alias("Top_Category"),
        _arg("Region", _GID["Region"], True).alias("Top_Region"),
        _arg("Customer_Segment", _GID["Customer_Segment"], True).alias("Top_Segment"),
    ]


def top_performers(master: DataFrame) -> DataFrame:
    return _performance_frame(master).agg(*_performer_columns())


def loss_order_share(master: DataFrame) -> DataFrame:
    """Percentage of lines with negative profit; NULL profit counts in the denominator only."""
    return master.agg(F.try_divide(F.count_if(F.col("Profit") < 0) * F.lit(100.0),
                                   F.count(F.lit(1))).cast("double").alias("Loss_Pct"))


def high_discount_margin(master: DataFrame, threshold: str = HIGH_DISCOUNT) -> DataFrame:
    cond = F.col("Discount") >= F.lit(threshold).cast("decimal(5,2)")
    return master.agg(F.avg(F.when(cond, F.col("Profit_Margin_Pct").cast("double"))).alias("Avg_Margin_Pct"))


def loss_share_by_region(master: DataFrame) -> DataFrame:
    return master.where(F.col("Region").isNotNull()).groupBy("Region").agg(
        (F.count_if(F.col("Profit") < 0) * F.lit(100.0) / F.count(F.lit(1))).cast("double").alias("Loss_Pct"))


def business_insights(master: DataFrame) -> DataFrame:
    """Totals, overall margin, top performers, loss share and high-discount margin in one row."""
    total = F.col("gid") == _GID["total"]
    tr = F.max(F.when(total, F.col("rev")))
    tp = F.max(F.when(total, F.col("prof")))
    out = _performance_frame(master).agg(
        F.coalesce(tr, F.lit(0)).cast("decimal(22,2)").alias("Total_Revenue"),
        F.coalesce(tp, F.lit(0)).cast("decimal(22,2)").alias("Total_Profit"),
        F.try_divide(tp.cast("double") * F.lit(100.0), tr.cast("double")).alias("Overall_Margin_Pct"),
        *_performer_columns(),
        F.try_divide(F.max(F.when(total, F.col("loss"))) * F.lit(100.0),
                     F.max(F.when(total, F.col("n")))).cast("double").alias("Loss_Pct"),
        F.max(F.when(total, F.col("high"))).alias("High_Discount_Margin_Pct"),
    )
    return out
