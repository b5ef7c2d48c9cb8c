"""Data-quality audit over the clean tables: one count (and money, where claims are involved) per check."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_MONEY = "decimal(28,2)"


def _check(name: str, df: DataFrame, qtd, valor=None) -> DataFrame:
    v = valor.cast(SUM_MONEY) if valor is not None else F.lit(None).cast(SUM_MONEY)
    return df.agg(qtd.cast("bigint").alias("qtd"), v.alias("valor")).select(
        F.lit(name).alias("verificacao"), "qtd", "valor")


def _duplicated_ids(name: str, df: DataFrame, key: str) -> DataFrame:
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__c")).where("__c > 1")
    return _check(name, repeated, F.count(F.lit(1)))


def data_quality_audit(model: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan claims and their cost, contracts without premium, missing sex, duplicate keys,
    reversed and missing coverage dates."""
    claims = model["silver_utilizacao"]
    members = model["silver_beneficiarios"]
    contracts = model["silver_contratos"]
    employers = model["silver_empresas"]
    member_ids = members.select("beneficiario_id").where(F.col("beneficiario_id").isNotNull()).distinct()
    orphans = claims.join(member_ids, "beneficiario_id", "left_anti")
    no_sex = members.where(F.col("sexo").isNull()).select("beneficiario_id").distinct()
    checks = [
        _check("claims_orfaos", orphans, F.count(F.lit(1)), F.coalesce(F.sum("valor_sinistro"), F.lit(0))),
        _check("contratos_sem_premio", contracts.where(F.col("valor_mensal").isNull()), F.count(F.lit(1))),
        _check("sinistros_sem_sexo", claims.join(no_sex, "beneficiario_id", "left_semi"), F.count(F.lit(1))),
        _check("membros_sem_sexo", members.where(F.col("sexo").isNull()), F.count(F.lit(1))),
        _duplicated_ids("contratos_duplicados", contracts, "contrato_id"),
        _duplicated_ids("membros_duplicados", members, "beneficiario_id"),
        _duplicated_ids("sinistros_duplicados", claims, "evento_id"),
        _duplicated_ids("empresas_duplicadas", employers, "empresa_id"),
        _check("vigencia_invertida", contracts.where(F.col("vigencia_fim") < F.col("vigencia_inicio")),
               F.count(F.lit(1))),
        _check("vigencia_nula", contracts.where(F.col("vigencia_inicio").isNull() | F.col("vigencia_fim").isNull()),
               F.count(F.lit(1))),
    ]
    return reduce(DataFrame.unionByName, checks)


# Reference SQL (DuckDB) over the silver CTEs.
DATA_QUALITY_AUDIT_SQL = """
SELECT 'claims_orfaos' AS verificacao, count(*) AS qtd, CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS valor
FROM silver_utilizacao u WHERE NOT EXISTS (SELECT 1 FROM silver_beneficiarios m WHERE m.beneficiario_id = u.beneficiario_id)
UNION ALL SELECT 'contratos_sem_premio', count(*), NULL FROM silver_contratos WHERE valor_mensal IS NULL
UNION ALL SELECT 'sinistros_sem_sexo', count(*), NULL FROM silver_utilizacao u
  WHERE EXISTS (SELECT 1 FROM silver_beneficiarios m WHERE m.beneficiario_id = u.beneficiario_id AND m.sexo IS NULL)
UNION ALL SELECT 'membros_sem_sexo', count(*), NULL FROM silver_beneficiarios WHERE sexo IS NULL
UNION ALL SELECT 'contratos_duplicados', count(*), NULL FROM (SELECT contrato_id FROM silver_contratos
  WHERE contrato_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'membros_duplicados', count(*), NULL FROM (SELECT beneficiario_id FROM silver_beneficiarios
  WHERE beneficiario_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'sinistros_duplicados', count(*), NULL FROM (SELECT evento_id FROM silver_utilizacao
  WHERE evento_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'empresas_duplicadas', count(*), NULL FROM (SELECT empresa_id FROM silver_empresas
  WHERE empresa_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'vigencia_invertida', count(*), NULL FROM silver_contratos WHERE vigencia_fim < vigencia_inicio
UNION ALL SELECT 'vigencia_nula', count(*), NULL FROM silver_contratos WHERE vigencia_inicio IS NULL OR vigencia_fim IS NULL
"""
