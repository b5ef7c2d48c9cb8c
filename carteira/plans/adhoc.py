"""Ad hoc SQL over the gold model, with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carteira.plans.warehouse import GOLD_TABLES

# Claims and cost per event group for event dates between two yyyyMMdd keys.
COST_BY_EVENT_GROUP_SQL = """
SELECT e.grupo_evento, COUNT(*) AS qtd, SUM(f.valor_sinistro) AS custo
FROM fct_utilizacao f
JOIN dim_evento_saude e ON e.sk_evento_saude = f.sk_evento_saude
WHERE f.sk_data_evento BETWEEN :inicio AND :fim
GROUP BY e.grupo_evento
ORDER BY custo DESC
"""


def query_gold(spark: SparkSession, model: Mapping[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters over the gold tables, each visible under its own name.

    The tables are registered as session temporary views named after the gold
    tables (dim_data, ..., fct_mensal_contrato), replacing views of the same name.
    """
    for name in GOLD_TABLES:
        model[name].createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
