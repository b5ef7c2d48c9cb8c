"""Small aggregate helpers: guarded ratios, Pearson correlation, medians of counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL (never an error) when either side is constant."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xd, yd = xc.cast("double"), yc.cast("double")
    return F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the single row of ``totals`` to every row of ``df`` (a one-row broadcast)."""
    return df.join(F.broadcast(totals), how="left", on=F.lit(True))


def histogram_quantile(df: DataFrame, value: str, prob: float, group: str | None = None,
                       name: str = "quantile") -> DataFrame:
    """Exact quantile (linear interpolation at p (n - 1)) of a column with few distinct values.

    Rows are first counted per distinct value (map-side combined), so the
    ordering only touches the value histogram, e.g. ages or month counts.
    """
    keys = [group] if group else []
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy(value) if keys else Window.orderBy(value)
    cum = (counts.withColumn("__hi", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
           .withColumn("__lo", F.col("__hi") - F.col("__c") + 1)
           .withColumn("__n", F.sum("__c").over(Window.partitionBy(*keys)) if keys
                       else F.sum("__c").over(Window.partitionBy())))
    h = F.lit(prob) * (F.col("__n") - 1)
    at = cum.withColumn("__h", h)
    lo_v = F.min(F.when((F.floor("__h") >= F.col("__lo")) & (F.floor("__h") <= F.col("__hi")), F.col(value)))
    hi_v = F.min(F.when((F.ceil("__h") >= F.col("__lo")) & (F.ceil("__h") <= F.col("__hi")), F.col(value)))
    frac = F.first(F.col("__h") - F.floor("__h"))
    res = at.groupBy(*keys).agg(lo_v.alias("__a"), hi_v.alias("__b"), frac.alias("__f"))
    return res.select(*keys, (F.col("__a") + F.col("__f") * (F.col("__b") - F.col("__a"))).cast("double").alias(name))
