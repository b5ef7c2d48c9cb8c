"""Use of each employer over any run of months, from monthly summaries that can be combined.

A summary holds the number of claims, a sketch of who claimed and a sketch of the amounts. Sketches of several months merge
into that of the whole run, so a period is answered without reading claims, and a claimant of many months counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions import domain as D

#: Size of the sketches: about 1.6 % error of distinct members, and under 1 % of the claims in the rank of an amount.
DISTINCT_BITS, RANKED_VALUES = 12, 400


def monthly_use(claims: DataFrame, members: DataFrame) -> DataFrame:
    """One summary per employer and event month. Claims without a date or a member with an employer drop out."""
    booked = claims.where(F.col("data_evento").isNotNull()).select("beneficiario_id", "data_evento", "valor_sinistro").join(
        members.where(F.col("empresa_id").isNotNull()).select("beneficiario_id", "empresa_id"), "beneficiario_id")
    cents = (F.col("valor_sinistro") * 100).cast("bigint")
    return booked.groupBy("empresa_id", D.month_label("data_evento").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("sinistros"), F.count("valor_sinistro").alias("valores"),
        F.hll_sketch_agg("beneficiario_id", F.lit(DISTINCT_BITS)).alias("quem"),
        F.kll_sketch_agg_bigint(cents, F.lit(RANKED_VALUES)).alias("quanto"))


def employer_use_by_period(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Claims, claimants, and median and 90th percentile of the amounts per employer and period (first and last month)."""
    spans = F.array(*[F.struct(F.lit(a).alias("inicio"), F.lit(b).alias("fim")) for a, b in periods])
    inside = F.filter(spans, lambda p: F.col("ano_mes").between(p["inicio"], p["fim"]))
    merged = (summaries.withColumn("p", F.explode(inside)).groupBy("empresa_id", "p.inicio", "p.fim")
              .agg(F.sum("sinistros").alias("sinistros"), F.sum("valores").alias("valores"),
                   F.hll_sketch_estimate(F.hll_union_agg("quem")).alias("membros"),
                   F.kll_merge_agg_bigint(F.when(F.col("valores") > 0, F.col("quanto"))).alias("quanto")))
    amount = lambda rank: F.when(F.col("valores") > 0, F.kll_sketch_get_quantile_bigint("quanto", F.lit(rank)) / 100).cast(
        "decimal(18,2)")
    return merged.select("empresa_id", "inicio", "fim", "sinistros", "membros", amount(0.5).alias("mediana"),
                         amount(0.9).alias("p90"))
