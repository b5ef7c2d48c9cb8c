"""Whether the cost cohorts of members last: two periods clustered apart, and who changed cohort between them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.plans import segmentation, utilization


class ModelOfPeriod(Mapping):
    """The gold model with the claims dated from ``first`` to ``last`` (yyyyMMdd) only.

    Everything derived from it follows from these claims; the limits reach the scan of the fact.
    """

    def __init__(self, model: Mapping[str, DataFrame], first: int, last: int) -> None:
        self.model, self.first, self.last = model, first, last

    def __getitem__(self, name: str) -> DataFrame:
        table = self.model[name]
        return table.where(F.col("sk_data_evento").between(self.first, self.last)) if name == "fct_utilizacao" else table

    def __iter__(self) -> Iterator[str]:
        return iter(self.model)

    def __len__(self) -> int:
        return len(self.model)


def period_cohorts(model: Mapping[str, DataFrame], first: int, last: int,
                   keep: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> DataFrame:
    """Cluster and cohort of every member by its claims in one period: beneficiario_id, cluster, coorte.

    ``keep(name, build)`` stores what later steps read again. A period without claims has no cohorts.
    """
    features = keep(f"member_features_{first}_{last}", lambda: segmentation.member_features(
        utilization.claims_wide(ModelOfPeriod(model, first, last))))
    if features.isEmpty():
        return features.select("beneficiario_id", F.lit(0).alias("cluster"), F.lit("").alias("coorte"))
    clusters = keep(f"member_clusters_{first}_{last}", lambda: segmentation.cluster_members(
        segmentation.log_standardize_features(features)))
    return segmentation.name_cohorts(clusters, features)


def cohort_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each member's cluster and cohort in both periods, and whether the cohort's name stayed the same.

    Members clustered in one period alone have NULLs for the other. Cluster numbers of two periods have nothing in common.
    """
    side = lambda cohorts, name: cohorts.select("beneficiario_id", F.col("cluster").alias(f"cluster_{name}"),
                                                F.col("coorte").alias(f"coorte_{name}"))
    return (side(before, "antes").join(side(after, "depois"), "beneficiario_id", "full")
            .withColumn("manteve", F.col("coorte_antes") == F.col("coorte_depois")))


def migration_pairs(migration: DataFrame) -> DataFrame:
    """Members per pair of earlier and later cohort, NULL where a member was not clustered."""
    return migration.groupBy("coorte_antes", "coorte_depois").agg(F.count(F.lit(1)).alias("membros"))
