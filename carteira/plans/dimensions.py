"""Gold dimensions: integer surrogate keys plus descriptive attributes.

Surrogate keys are 1..N in natural-key order (NULL keys first). They are
assigned with the range-partitioned numbering of
:func:`carteira.operators.ordering.number_rows`, never with a single-partition
window, and are fixed once the dimension is published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.ordering import number_rows

CALENDAR_START, CALENDAR_END = "2021-01-01", "2027-12-31"


def dim_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("data")).select(
        D.date_key("data").alias("sk_data"),
        "data",
        F.year("data").alias("ano"),
        F.month("data").alias("mes"),
        F.quarter("data").alias("trimestre"),
        D.month_label("data").alias("ano_mes"),
    )


EMPLOYER_COLUMNS = ("empresa_id", "empresa_nome", "setor", "porte", "uf", "data_inicio_relacionamento")
PLAN_COLUMNS = ("plano_id", "plano_nome", "operadora_id", "operadora_nome", "segmentacao", "acomodacao",
                "flag_coparticipacao", "preco_vida_mes")
BROKER_COLUMNS = ("corretor_id", "corretor_nome", "regiao", "senioridade", "data_admissao", "meses_de_casa")
MEMBER_COLUMNS = ("beneficiario_id", "sexo", "data_nascimento", "idade", "faixa_etaria", "tipo_beneficiario",
                  "data_adesao", "data_cancelamento", "flag_ativo")


def _keyed(df: DataFrame, columns: tuple[str, ...], sk: str) -> DataFrame:
    """Number rows 1..N by natural key (first column), NULLs first; rows sharing a key are
    ordered by their other columns, so the numbering never depends on row order."""
    return number_rows(df.select(*columns), list(columns), sk).select(sk, *columns)


def dim_employer(employers: DataFrame) -> DataFrame:
    """Employer dimension over the clean employer rows."""
    return _keyed(employers, EMPLOYER_COLUMNS, "sk_empresa")


def dim_plan(plans: DataFrame, insurers: DataFrame) -> DataFrame:
    """Plan dimension with its insurer flattened in; co-pay true only for SIM."""
    flat = plans.join(insurers.select("operadora_id", "operadora_nome"), "operadora_id", "left")
    flat = flat.withColumn("flag_coparticipacao", F.coalesce(F.col("coparticipacao") == "SIM", F.lit(False)))
    return _keyed(flat, PLAN_COLUMNS, "sk_plano")


def dim_broker(brokers: DataFrame, ref_date: str) -> DataFrame:
    """Broker dimension with tenure in whole months at the reference date."""
    df = brokers.withColumn("meses_de_casa",
                            D.whole_months_between(F.lit(ref_date).cast("date"), F.col("data_admissao")))
    return _keyed(df, BROKER_COLUMNS, "sk_corretor")


def dim_member(members: DataFrame, ref_date: str) -> DataFrame:
    """Member dimension with age, age band and active flag at the reference date.

    Active means no cancellation, or a cancellation strictly after the
    reference date; the join date is ignored.
    """
    ref = F.lit(ref_date).cast("date")
    df = (members
          .withColumn("idade", D.age_at(ref_date, F.col("data_nascimento")))
          .withColumn("faixa_etaria", D.age_band(F.col("idade")))
          .withColumn("flag_ativo", F.col("data_cancelamento").isNull() | (F.col("data_cancelamento") > ref)))
    return _keyed(df, MEMBER_COLUMNS, "sk_beneficiario")


def dim_event(claims: DataFrame) -> DataFrame:
    """Observed (event type, specialty) pairs with event group and avoidable-ER flag."""
    pairs = claims.select("tipo_evento", "especialidade").distinct()
    pairs = pairs.select(
        "tipo_evento", "especialidade",
        D.event_group("tipo_evento").alias("grupo_evento"),
        D.avoidable_er("tipo_evento", "especialidade").alias("flag_ps_evitavel"),
    )
    keyed = number_rows(pairs, ["tipo_evento", "especialidade"], "sk_evento_saude")
    return keyed.select("sk_evento_saude", "tipo_evento", "especialidade", "grupo_evento", "flag_ps_evitavel")


def _months_between_sql(later: str, earlier: str) -> str:
    """Spark's month difference in DuckDB SQL: whole when days match or both are month ends."""
    return (f"((year({later}) * 12 + month({later})) - (year({earlier}) * 12 + month({earlier})) + "
            f"CASE WHEN day({later}) = day({earlier}) OR ({later} = last_day({later}) AND {earlier} = last_day({earlier})) "
            f"THEN 0 ELSE (day({later}) - day({earlier})) / 31.0 END)")


def _age_band_sql(age: str) -> str:
    whens = " ".join(f"WHEN {age} <= {upper} THEN '{label}'" for upper, label in D.AGE_BANDS)
    return f"CASE {whens} ELSE '{D.OLDEST_BAND}' END"


def _event_group_sql(tipo: str) -> str:
    whens = " ".join(f"WHEN {tipo} = '{t}' THEN '{g}'" for t, g in D.EVENT_GROUPS.items())
    return f"CASE {whens} ELSE '{D.DEFAULT_EVENT_GROUP}' END"


def _order_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in columns)


_AVOIDABLE_SQL = ", ".join(f"'{s}'" for s in D.AVOIDABLE_ER_SPECIALTIES)

# Reference SQL (DuckDB) of the dimensions over the silver CTEs; the reference date is {ref}.
DIMENSIONS_SQL = {
    "dim_data": f"""SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_data, CAST(d AS DATE) AS data,
        year(d) AS ano, month(d) AS mes, quarter(d) AS trimestre, strftime(d, '%Y-%m') AS ano_mes
        FROM (SELECT unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY)) AS d)""",
    "dim_empresa": f"""SELECT row_number() OVER (ORDER BY {_order_sql(EMPLOYER_COLUMNS)}) AS sk_empresa, empresa_id,
        empresa_nome, setor, porte, uf, data_inicio_relacionamento FROM silver_empresas""",
    "dim_plano": f"""SELECT row_number() OVER (ORDER BY {_order_sql(PLAN_COLUMNS)}) AS sk_plano, *
        FROM (SELECT p.plano_id, p.plano_nome, p.operadora_id, o.operadora_nome, p.segmentacao, p.acomodacao,
              coalesce(p.coparticipacao = 'SIM', false) AS flag_coparticipacao, p.preco_vida_mes
              FROM silver_planos p LEFT JOIN silver_operadoras o ON p.operadora_id = o.operadora_id)""",
    "dim_corretor": f"""SELECT row_number() OVER (ORDER BY {_order_sql(BROKER_COLUMNS)}) AS sk_corretor, *
        FROM (SELECT corretor_id, corretor_nome, regiao, senioridade, data_admissao,
              CAST(floor({_months_between_sql("DATE '{ref}'", 'data_admissao')}) AS INTEGER) AS meses_de_casa
              FROM silver_corretores)""",
    "dim_beneficiario": f"""SELECT row_number() OVER (ORDER BY {_order_sql(MEMBER_COLUMNS)}) AS sk_beneficiario, *
        FROM (SELECT beneficiario_id, sexo, data_nascimento, idade, {_age_band_sql('idade')} AS faixa_etaria,
              tipo_beneficiario, data_adesao, data_cancelamento,
              (data_cancelamento IS NULL OR data_cancelamento > DATE '{{ref}}') AS flag_ativo
              FROM (SELECT *, CAST(floor({_months_between_sql("DATE '{ref}'", 'data_nascimento')} / 12) AS INTEGER)
                    AS idade FROM silver_beneficiarios))""",
    "dim_evento_saude": f"""SELECT row_number() OVER (ORDER BY tipo_evento NULLS FIRST, especialidade NULLS FIRST)
        AS sk_evento_saude, tipo_evento, especialidade, {_event_group_sql('tipo_evento')} AS grupo_evento,
        coalesce(tipo_evento = '{D.EMERGENCY}' AND especialidade IN ({_AVOIDABLE_SQL}), false) AS flag_ps_evitavel
        FROM (SELECT DISTINCT tipo_evento, especialidade FROM silver_utilizacao)""",
}
