"""Revenue forecast and anomaly flags built on the yearly series and line statistics.

The forecast fits an ordinary least-squares trend to yearly revenue with Spark's
regression aggregates (``regr_slope`` / ``regr_intercept``) over the one-row-per-year
table and projects it forward; no model is fitted on Spark's driver.

Anomalies are flagged two ways: lines whose sales lie far outside the robust range of
their category in their year (median +- k * MAD, from bounded-memory quantile sketches), and years
whose revenue change is far outside the usual year-over-year change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.trends import year_order

HORIZON_YEARS = 3
# Lines further than this many scaled MADs from their group median are anomalous.
LINE_MAD_LIMIT = 5.0
# A year is anomalous when its growth is this many standard deviations from the mean growth.
YEAR_Z_LIMIT = 2.0
# 1.4826 * MAD estimates a normal standard deviation.
MAD_SCALE = 1.4826
# The same for the mean absolute deviation.
MEAN_DEVIATION_SCALE = 1.2533
# Median sketches keep memory per group bounded on unbounded sales values.
APPROX_ACCURACY = 10_000


def revenue_forecast(master: DataFrame, horizon: int = HORIZON_YEARS) -> DataFrame:
    """Yearly revenue history plus a linear-trend forecast for the next ``horizon`` years.

    Columns: Year, Revenue (NULL for forecast years), Forecast (the fitted trend),
    Is_Forecast.  The fit runs over the per-year aggregate, a handful of rows.
    """
    y = master.groupBy("Year").agg(F.sum("Sales").cast("double").alias("Revenue"))
    fit = y.agg(F.regr_slope("Revenue", "Year").alias("b"), F.regr_intercept("Revenue", "Year").alias("a"),
                F.max("Year").alias("last"))
    slope = fit.select("b").scalar()
    icpt = fit.select("a").scalar()
    last = fit.select("last").scalar()
    ahead = master.sparkSession.range(1, horizon + 1).select((last + F.col("id")).cast("int").alias("Year"))
    ahead = ahead.where(last.isNotNull()).select("Year", F.lit(None).cast("double").alias("Revenue"))
    allyears = y.unionByName(ahead)
    pred = F.round(icpt + slope * F.col("Year"), 2)
    return allyears.select("Year", "Revenue", pred.alias("Forecast"),
                           F.col("Revenue").isNull().alias("Is_Forecast")).orderBy("Year")


def line_anomalies(master: DataFrame, limit: float = LINE_MAD_LIMIT) -> DataFrame:
    """Lines whose Sales deviate from their (Year, Category) median by more than ``limit`` scaled MADs.

    Lines without a category are a group like others.  Where more than half of a group's sales are
    equal its MAD is 0, and the mean absolute deviation takes its place.
    """
    key = ["Year", "Category"]
    s = F.col("Sales").cast("double")

    def with_group(lines: DataFrame, stats: DataFrame) -> DataFrame:
        stats = F.broadcast(stats.withColumnsRenamed({c: f"{c}_of" for c in key}))  # a row for each year and category
        return lines.join(stats, F.col("Year").eqNullSafe(F.col("Year_of")) & F.col("Category").eqNullSafe(F.col("Category_of"))).drop("Year_of", "Category_of")

    med = master.groupBy(*key).agg(F.percentile_approx(s, 0.5, APPROX_ACCURACY).alias("med"))
    dev = with_group(master, med).withColumn("absdev", F.abs(s - F.col("med")))
    mad = dev.groupBy(*key).agg(F.percentile_approx("absdev", 0.5, APPROX_ACCURACY).alias("mad"), F.avg("absdev").alias("mean_dev"))
    scale = F.when(F.col("mad") > 0, F.col("mad") * MAD_SCALE).otherwise(F.col("mean_dev") * MEAN_DEVIATION_SCALE)
    scored = with_group(dev, mad).withColumn("Score", F.try_divide(F.col("absdev"), scale))
    return scored.where(F.col("Score") > limit).select(
        "Year", "Category", "Order_ID", "Product_Name", "Sales", F.round("Score", 2).alias("Score"))


def year_anomalies(master: DataFrame, limit: float = YEAR_Z_LIMIT) -> DataFrame:
    """Every year with its revenue growth and whether it is an outlier among all years' growth."""
    y = master.groupBy("Year").agg(F.sum("Sales").cast("double").alias("Revenue"))
    g = y.withColumn("Growth", F.try_divide(F.col("Revenue") - F.lag("Revenue").over(year_order()),
                                            F.lag("Revenue").over(year_order())))
    all_years = Window.partitionBy()
    z = F.try_divide(F.col("Growth") - F.avg("Growth").over(all_years), F.stddev_samp("Growth").over(all_years))
    return g.select("Year", "Revenue", F.round(F.col("Growth") * 100, 2).alias("Growth_Pct"),
                    F.round(z, 2).alias("Z"), F.coalesce(F.abs(z) > limit, F.lit(False)).alias("Is_Anomaly"))


def sales_anomaly_detection(master: DataFrame, limit: float = LINE_MAD_LIMIT) -> DataFrame:
    """Lines flagged for review, with the scale of their deviation (see ``line_anomalies``)."""
    return line_anomalies(master, limit)
