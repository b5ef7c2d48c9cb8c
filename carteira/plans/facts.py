"""Gold facts: contract transactions, claim transactions and the contract-month snapshot.

Join plans aggregate or resolve on the small side first and shuffle the large
side once:

- claims meet one member-side lookup (member -> contract, employer, plan and
  their surrogate keys) in a single join keyed by member id;
- the monthly snapshot shuffles short claim rows once, to their members, and
  sums them by contract and month in each task before they move again;
- active lives come from +1/-1 membership deltas and a running sum per
  contract over months, instead of a members x months fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.joins import shuffled

MONEY = "decimal(18,2)"
#: Event month (yyyyMM) of a claim, by which the claim fact is stored.
EVENT_MONTH = "mes_evento"
#: Columns of the facts that are stored by month.
STORED_FACTS = {
    "fct_utilizacao": "sk_data_evento int, sk_beneficiario bigint, sk_empresa bigint, sk_plano bigint, "
                      f"sk_evento_saude bigint, evento_id bigint, contrato_id bigint, valor_sinistro decimal(18,2), {EVENT_MONTH} int",
    "fct_mensal_contrato": "sk_mes_competencia int, sk_empresa bigint, sk_plano bigint, sk_corretor bigint, "
                           "contrato_id bigint, ano_mes string, premio_competencia decimal(18,2), vidas_ativas int, "
                           "valor_sinistros_mes decimal(18,2), qtd_eventos_mes int",
}


def claims_between(model: Mapping[str, DataFrame], first: int, last: int) -> DataFrame:
    """Claim fact rows with an event date between two yyyyMMdd keys; a stored model opens the files of those months only."""
    if hasattr(model, "claims_between"):
        return model.claims_between(first, last)
    return model["fct_utilizacao"].where(F.col("sk_data_evento").between(first, last))


def _keys(dim: DataFrame, natural: str, surrogate: str) -> DataFrame:
    return dim.select(natural, surrogate)


def fact_contracts(contracts: DataFrame, dim_empresa: DataFrame, dim_plano: DataFrame,
                   dim_corretor: DataFrame) -> DataFrame:
    """One row per clean contract row (times matching dimension rows) with keys and premium measures."""
    df = (contracts
          .join(_keys(dim_empresa, "empresa_id", "sk_empresa"), "empresa_id", "left")
          .join(_keys(dim_plano, "plano_id", "sk_plano"), "plano_id", "left")
          .join(_keys(dim_corretor, "corretor_id", "sk_corretor"), "corretor_id", "left"))
    monthly = F.col("valor_mensal")
    lives = F.col("num_vidas")
    return df.select(
        D.date_key("data_venda").alias("sk_data_venda"),
        D.date_key("vigencia_inicio").alias("sk_vigencia_inicio"),
        D.date_key("vigencia_fim").alias("sk_vigencia_fim"),
        "sk_empresa", "sk_plano", "sk_corretor", "contrato_id", "status", "num_vidas", "valor_mensal",
        (monthly * 12).try_cast(MONEY).alias("valor_anualizado"),
        F.when(lives > 0, F.round(F.try_divide(monthly, lives), 2)).try_cast(MONEY).alias("ticket_por_vida"),
    )


def member_lookup(members: DataFrame, contracts: DataFrame, dim_beneficiario: DataFrame,
                  dim_empresa: DataFrame, dim_plano: DataFrame) -> DataFrame:
    """Per member row: contract, member's employer, plan and their surrogate keys.

    Every lookup is a left join that repeats the row once per match, exactly
    as a chain of lookups from each claim would.
    """
    # members last, so that the rows lie by member when the claims meet them
    return (members.select("beneficiario_id", "contrato_id", "empresa_id")
            .join(shuffled(contracts.select("contrato_id", "plano_id")), "contrato_id", "left")
            .join(_keys(dim_plano, "plano_id", "sk_plano"), "plano_id", "left")
            .join(_keys(dim_empresa, "empresa_id", "sk_empresa"), "empresa_id", "left")
            .join(shuffled(_keys(dim_beneficiario, "beneficiario_id", "sk_beneficiario")), "beneficiario_id", "left"))


def fact_claims(claims: DataFrame, members: DataFrame, contracts: DataFrame, dim_beneficiario: DataFrame,
                dim_empresa: DataFrame, dim_plano: DataFrame, dim_evento: DataFrame) -> DataFrame:
    """One row per clean claim (times matching lookup rows) with its keys; orphans keep NULL keys.

    The employer is the member's, not the contract's. A NULL event type or
    specialty never matches the event dimension.
    """
    lookup = member_lookup(members, contracts, dim_beneficiario, dim_empresa, dim_plano)
    events = dim_evento.select("tipo_evento", "especialidade", "sk_evento_saude")
    # events first: their short keys travel to the members instead of their texts
    df = (claims.join(events, ["tipo_evento", "especialidade"], "left").drop("tipo_evento", "especialidade")
          .join(shuffled(lookup), "beneficiario_id", "left"))
    return df.select(
        D.date_key("data_evento").alias("sk_data_evento"),
        "sk_beneficiario", "sk_empresa", "sk_plano", "sk_evento_saude", "evento_id", "contrato_id",
        "valor_sinistro",
    )


def coverage_months(contracts: DataFrame) -> DataFrame:
    """One row per contract row and calendar month touched by its coverage, both ends included.

    NULL or reversed coverage dates give no rows.
    """
    start = F.trunc("vigencia_inicio", "MM")
    end = F.trunc("vigencia_fim", "MM")
    valid = contracts.where(F.col("vigencia_inicio").isNotNull() & F.col("vigencia_fim").isNotNull()
                            & (start <= end))
    return valid.withColumn("mes", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))))


def active_lives(months: DataFrame, members: DataFrame) -> DataFrame:
    """Active member rows per (contrato_id, mes) of ``months`` (distinct contract-months).

    A member row counts in month m when it joined on or before the month's
    last day and was not cancelled before its first day, i.e. for months in
    [month(data_adesao), month(data_cancelamento)]. Each member contributes a
    +1 at its first month and a -1 after its last (one scan, two events); a
    running sum per contract over its few distinct months gives the count,
    whatever the contract size. The deltas are pre-aggregated per
    (contract, month) before the window, so a contract holding a large share
    of all members adds no skew.
    """
    first = F.trunc("data_adesao", "MM")
    last = F.trunc("data_cancelamento", "MM")
    spans = (members.where(F.col("contrato_id").isNotNull() & F.col("data_adesao").isNotNull())
             .select("contrato_id", first.alias("first"), last.alias("last"))
             .where(F.col("last").isNull() | (F.col("last") >= F.col("first"))))
    events = F.explode(F.array(
        F.struct(F.col("first").alias("mes"), F.lit(1).alias("d")),
        F.struct(F.add_months("last", 1).alias("mes"), F.lit(-1).alias("d"))))
    deltas = (spans.select("contrato_id", events.alias("e"))
              .select("contrato_id", "e.mes", "e.d").where(F.col("mes").isNotNull()))
    keys = months.select("contrato_id", "mes")
    combined = (deltas.unionByName(keys.withColumn("d", F.lit(0)))
                .groupBy("contrato_id", "mes").agg(F.sum("d").alias("d")))
    running = Window.partitionBy("contrato_id").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    counts = combined.withColumn("ativos", F.sum("d").over(running))
    return counts.join(shuffled(keys), ["contrato_id", "mes"], "left_semi").select("contrato_id", "mes", "ativos")


def monthly_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claim amount and count per (member's contrato_id, event month).

    Claims are shuffled once, to meet their members; each task then sums what it holds by contract and month.
    """
    dated = claims.where(F.col("data_evento").isNotNull()).select(
        "beneficiario_id", F.trunc("data_evento", "MM").alias("mes"), "valor_sinistro",
        F.col("evento_id").isNotNull().alias("com_id"))
    links = members.where(F.col("contrato_id").isNotNull()).select("beneficiario_id", "contrato_id")
    return (dated.join(shuffled(links), "beneficiario_id").groupBy("contrato_id", "mes")
            .agg(F.sum("valor_sinistro").alias("valor_sinistros_mes"), F.count_if("com_id").alias("qtd_eventos_mes")))


def fact_contract_month(contracts: DataFrame, members: DataFrame, claims: DataFrame,
                        dim_empresa: DataFrame, dim_plano: DataFrame, dim_corretor: DataFrame) -> DataFrame:
    """Contract x accounting-month snapshot: full monthly premium, active lives, claims of the month.

    Premium is the full monthly value (no pro-rata, status ignored, NULL kept).
    Lives count member rows of the contract active in the month, times the
    grid rows of that (contract, month). Claims are those of the contract's
    members with an event in the month; both are zero when there are none.
    """
    keyed = (contracts  # keys are looked up per contract, before its months are listed
             .join(_keys(dim_empresa, "empresa_id", "sk_empresa"), "empresa_id", "left")
             .join(_keys(dim_plano, "plano_id", "sk_plano"), "plano_id", "left")
             .join(_keys(dim_corretor, "corretor_id", "sk_corretor"), "corretor_id", "left"))
    multiplicity = coverage_months(contracts).groupBy("contrato_id", "mes").agg(F.count(F.lit(1)).alias("k"))
    lives = (active_lives(multiplicity, members).join(shuffled(multiplicity), ["contrato_id", "mes"])
             .select("contrato_id", "mes", (F.col("ativos") * F.col("k")).alias("vidas")))
    claims_m = monthly_claims(claims, members)
    df = (coverage_months(keyed)
          .join(shuffled(lives), ["contrato_id", "mes"], "left")
          .join(shuffled(claims_m), ["contrato_id", "mes"], "left"))
    return df.select(
        D.date_key("mes").alias("sk_mes_competencia"),
        "sk_empresa", "sk_plano", "sk_corretor", "contrato_id",
        D.month_label("mes").alias("ano_mes"),
        F.col("valor_mensal").alias("premio_competencia"),
        F.coalesce(F.col("vidas"), F.lit(0)).cast("int").alias("vidas_ativas"),
        F.coalesce(F.col("valor_sinistros_mes"), F.lit(0)).try_cast(MONEY).alias("valor_sinistros_mes"),
        F.coalesce(F.col("qtd_eventos_mes"), F.lit(0)).cast("int").alias("qtd_eventos_mes"),
    )


def _key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


# Reference SQL (DuckDB) of the facts over the silver and dimension CTEs.
FACTS_SQL = {
    "fct_contratos": f"""SELECT {_key_sql('c.data_venda')} AS sk_data_venda, {_key_sql('c.vigencia_inicio')} AS sk_vigencia_inicio,
        {_key_sql('c.vigencia_fim')} AS sk_vigencia_fim, e.sk_empresa, p.sk_plano, k.sk_corretor, c.contrato_id, c.status,
        c.num_vidas, c.valor_mensal, CAST(c.valor_mensal * 12 AS DECIMAL(18,2)) AS valor_anualizado,
        CASE WHEN c.num_vidas > 0 THEN CAST(sign(c.valor_mensal) * ((2 * abs(CAST(c.valor_mensal * 100 AS BIGINT)) + c.num_vidas)
             // (2 * c.num_vidas)) / 100 AS DECIMAL(18,2)) END AS ticket_por_vida
        FROM silver_contratos c
        LEFT JOIN dim_empresa e ON c.empresa_id = e.empresa_id
        LEFT JOIN dim_plano p ON c.plano_id = p.plano_id
        LEFT JOIN dim_corretor k ON c.corretor_id = k.corretor_id""",
    "fct_utilizacao": f"""SELECT {_key_sql('u.data_evento')} AS sk_data_evento, db.sk_beneficiario, de.sk_empresa,
        dp.sk_plano, ev.sk_evento_saude, u.evento_id, m.contrato_id, u.valor_sinistro
        FROM silver_utilizacao u
        LEFT JOIN silver_beneficiarios m ON u.beneficiario_id = m.beneficiario_id
        LEFT JOIN silver_contratos k ON m.contrato_id = k.contrato_id
        LEFT JOIN dim_beneficiario db ON u.beneficiario_id = db.beneficiario_id
        LEFT JOIN dim_empresa de ON m.empresa_id = de.empresa_id
        LEFT JOIN dim_plano dp ON k.plano_id = dp.plano_id
        LEFT JOIN dim_evento_saude ev ON u.tipo_evento = ev.tipo_evento AND u.especialidade = ev.especialidade""",
    "grade_mensal": """SELECT c.*, CAST(unnest(generate_series(date_trunc('month', c.vigencia_inicio),
            date_trunc('month', c.vigencia_fim), INTERVAL 1 MONTH)) AS DATE) AS mes
        FROM silver_contratos c
        WHERE c.vigencia_inicio IS NOT NULL AND c.vigencia_fim IS NOT NULL
          AND date_trunc('month', c.vigencia_inicio) <= date_trunc('month', c.vigencia_fim)""",
    "vidas_mes": """SELECT g.contrato_id, g.mes, count(*) AS vidas FROM grade_mensal g
        JOIN silver_beneficiarios m ON g.contrato_id = m.contrato_id
        WHERE m.data_adesao <= last_day(g.mes) AND (m.data_cancelamento IS NULL OR m.data_cancelamento >= g.mes)
        GROUP BY g.contrato_id, g.mes""",
    "sinistros_mes": """SELECT m.contrato_id, CAST(date_trunc('month', u.data_evento) AS DATE) AS mes,
        sum(u.valor_sinistro) AS valor, count(u.evento_id) AS qtd
        FROM silver_utilizacao u JOIN silver_beneficiarios m ON u.beneficiario_id = m.beneficiario_id
        WHERE m.contrato_id IS NOT NULL AND u.data_evento IS NOT NULL
        GROUP BY m.contrato_id, date_trunc('month', u.data_evento)""",
    "fct_mensal_contrato": f"""SELECT {_key_sql('g.mes')} AS sk_mes_competencia, e.sk_empresa, p.sk_plano, k.sk_corretor,
        g.contrato_id, strftime(g.mes, '%Y-%m') AS ano_mes, g.valor_mensal AS premio_competencia,
        CAST(coalesce(v.vidas, 0) AS INTEGER) AS vidas_ativas,
        CAST(coalesce(s.valor, 0) AS DECIMAL(18,2)) AS valor_sinistros_mes,
        CAST(coalesce(s.qtd, 0) AS INTEGER) AS qtd_eventos_mes
        FROM grade_mensal g
        LEFT JOIN dim_empresa e ON g.empresa_id = e.empresa_id
        LEFT JOIN dim_plano p ON g.plano_id = p.plano_id
        LEFT JOIN dim_corretor k ON g.corretor_id = k.corretor_id
        LEFT JOIN vidas_mes v ON g.contrato_id = v.contrato_id AND g.mes = v.mes
        LEFT JOIN sinistros_mes s ON g.contrato_id = s.contrato_id AND g.mes = s.mes""",
}
