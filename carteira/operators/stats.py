"""Rank correlation, Kruskal-Wallis and chi-square independence tests as Spark jobs.

Ranks come from :func:`carteira.operators.ordering.average_ranks` (ties share
their mean position, computed over distinct values), the statistics are
single aggregates, and only the tail probability of each result row is
computed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.tails import chi2_pvalue, t_pvalue
from carteira.operators.aggregates import attach_totals, pearson
from carteira.operators.ordering import average_ranks


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman rho of x and y over pairs without NULLs, with a two-sided t-test p-value.

    rho is the Pearson correlation of average ranks; NULL when either side is constant.
    Returns one row (n, rho, p_valor).
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    ranked = average_ranks(average_ranks(pairs, "__x", "__rx"), "__y", "__ry")
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), pearson("__rx", "__ry").alias("rho"))
    n = F.col("n").cast("double")
    t = F.col("rho") * F.sqrt(F.try_divide(n - 2, 1 - F.col("rho") * F.col("rho")))
    p = F.when(F.col("rho").isNull(), F.lit(None).cast("double")).when(
        F.abs(F.col("rho")) >= 1.0, F.lit(0.0)).otherwise(t_pvalue(t, n - 2))
    return agg.select(F.col("n").cast("bigint").alias("n"), "rho", p.alias("p_valor"))


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H over rows with non-NULL group and value; one row (n, grupos, h, p_valor)."""
    data = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).alias("__g"), F.col(value).cast("double").alias("__v"))
    ranked = average_ranks(data, "__v", "__r")
    per_group = ranked.groupBy("__g").agg(F.sum("__r").alias("__R"), F.count(F.lit(1)).alias("__n"))
    groups = per_group.agg(F.sum(F.col("__R") * F.col("__R") / F.col("__n")).alias("__s"),
                           F.sum("__n").alias("n"), F.count(F.lit(1)).alias("grupos"))
    ties = (data.groupBy("__v").agg(F.count(F.lit(1)).cast("double").alias("__t"))
            .agg(F.sum(F.col("__t") ** 3 - F.col("__t")).alias("__ties")))
    agg = attach_totals(groups, ties)
    n = F.col("n").cast("double")
    h_raw = 12.0 / (n * (n + 1)) * F.col("__s") - 3.0 * (n + 1)
    correction = 1.0 - F.col("__ties") / (n * n * n - n)
    h = F.try_divide(h_raw, correction)
    out = agg.select(F.col("n").cast("bigint").alias("n"), F.col("grupos").cast("int").alias("grupos"), h.alias("h"))
    return out.withColumn("p_valor", chi2_pvalue(F.col("h"), F.col("grupos") - 1))


def chi_square(df: DataFrame, row: str, col: str, count: str | None = None) -> DataFrame:
    """Chi-square test of independence of two categorical columns (NULL pairs dropped).

    Sums (O - E)^2 / E over every cell, empty ones included, through the
    identity sum O^2 / E - n over observed cells. With one degree of freedom
    Yates' correction applies. Row and column totals come from windows over the
    cells, so no join broadcasts a table.
    With ``count``, a row stands for as many rows as that column says.
    Returns one row (qui2, gl, p_valor).
    """
    data = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).select(
        F.col(row).cast("string").alias("__a"), F.col(col).cast("string").alias("__b"),
        (F.col(count) if count else F.lit(1)).alias("__w"))
    cells = data.groupBy("__a", "__b").agg(F.sum("__w").cast("double").alias("__o"))
    in_row, in_col = Window.partitionBy("__a"), Window.partitionBy("__b")
    cells = cells.select(
        "__a", "__b", "__o", F.sum("__o").over(in_row).alias("__ra"), F.count("__o").over(in_row).alias("__ka"),
        F.sum("__o").over(in_col).alias("__cb"), F.count("__o").over(in_col).alias("__kb"))
    out = cells.agg(
        F.sum("__o").alias("__n"), F.countDistinct("__a").alias("__R"), F.countDistinct("__b").alias("__C"),
        F.sum(F.col("__o") * F.col("__o") / (F.col("__ra") * F.col("__cb"))).alias("__s"),
        F.sum(1 / (F.col("__ra") * F.col("__ka"))).alias("__1_r"), F.sum(1 / (F.col("__cb") * F.col("__kb"))).alias("__1_c"),
        F.max(F.struct("__o", "__ra", "__cb")).alias("__cell"))
    # in a 2 x 2 table |O - E| is the same in all four cells, so one observed cell tells it
    n = F.col("__n")
    off = F.abs(F.col("__cell.__o") - F.col("__cell.__ra") * F.col("__cell.__cb") / n)
    yates = F.pow(F.greatest(off - 0.5, F.lit(0.0)), 2) * n * F.col("__1_r") * F.col("__1_c")
    dof = ((F.col("__R") - 1) * (F.col("__C") - 1)).cast("int")
    stat = F.when(dof == 1, yates).otherwise(n * F.col("__s") - n)
    res = out.select(stat.alias("qui2"), dof.alias("gl"))
    return res.withColumn("p_valor", F.when(F.col("gl") > 0, chi2_pvalue(F.col("qui2"), F.col("gl"))))
