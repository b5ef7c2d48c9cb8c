"""Report tables published from the stored gold model."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carteira.plans import actuarial, commercial, concentration, utilization
from carteira.sources import storage

REPORT_DATABASE = "carteira_reports"


def standing_reports(gold: Mapping[str, DataFrame], ref_date: str, quarter: tuple[str, str]) -> dict[str, tuple[DataFrame, str]]:
    """The seven month-end reports, each with the column that its control total sums."""
    return {
        "plan_sales": (commercial.plan_sales(gold, ref_date), "vendas"),
        "employer_premium": (commercial.employer_premium(gold, ref_date), "premio_mensal"),
        "contracts_in_force": (commercial.contracts_in_force(gold, *quarter), "valor_mensal"),
        "expiring_contracts": (commercial.expiring_contracts(gold, ref_date), "valor_mensal"),
        "employer_loss_ratio": (actuarial.employer_loss_ratio(gold, ref_date), "sinistros"),
        "claims_with_member": (concentration.claims_with_member(gold), "valor_sinistro"),
        "claims_wide": (utilization.claims_wide(gold), "valor_sinistro"),
    }


def publish_reports(spark: SparkSession, gold: Mapping[str, DataFrame], location: str, ref_date: str,
                    quarter: tuple[str, str], database: str = REPORT_DATABASE) -> DataFrame:
    """Publish the standing reports as catalog tables; returns rows and control total of each.

    Every run writes to new folders and then points the catalog table there, so a reader finds the old
    report or the new one, whole. Folders of earlier runs stay until they are removed by hand.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/catalog/{database}'")
    done = []
    for name, (report, column) in standing_reports(gold, ref_date, quarter).items():
        total = Observation()
        path = storage.table_path(location, "reports", f"{name}-{uuid.uuid4().hex}")
        rows = storage.publish_table(report.observe(total, F.sum(column).cast("decimal(28,2)").alias("total")), path)
        storage.point_table(spark, database, name, path)
        done.append((name, rows, total.get["total"] or 0))
    return spark.createDataFrame([(n, r, str(t)) for n, r, t in done], "relatorio string, linhas bigint, total string").select(
        "relatorio", "linhas", F.col("total").cast("decimal(28,2)").alias("total"))
