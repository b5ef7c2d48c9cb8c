"""Utilisation patterns: cost by event type, specialty and group, emergency-room use.

These keep orphan claims in their totals. Every report is one or two
aggregates over the claim fact and its small event dimension; members join
only after their claims are counted. Shares divide by a one-row total.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.aggregates import attach_totals
from carteira.operators.joins import shuffled

SUM_MONEY = "decimal(28,2)"
ADMISSION = "INTERNACAO"


def claims_wide(model: Mapping[str, DataFrame]) -> DataFrame:
    """Claims with event, member, employer and plan attributes; NULL where unmatched.

    Member, employer and plan attributes are attached to the distinct
    (member, employer, plan) key combinations of the claims first (about one
    row per member, combined map-side), so the claims themselves are shuffled
    once, by that key triple, instead of once per dimension.
    """
    keys = ["sk_beneficiario", "sk_empresa", "sk_plano"]
    events = model["dim_evento_saude"].select("sk_evento_saude", "tipo_evento", "especialidade", "grupo_evento",
                                              "flag_ps_evitavel")
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id", "sexo", "idade",
                                               "faixa_etaria", "tipo_beneficiario")
    employers = model["dim_empresa"].select("sk_empresa", "empresa_nome", "setor", "porte", "uf")
    plans = model["dim_plano"].select("sk_plano", "plano_nome", "operadora_nome", "segmentacao", "acomodacao",
                                      "flag_coparticipacao", "preco_vida_mes")
    facts = model["fct_utilizacao"]
    combos = facts.select(*keys).distinct()
    attrs = (combos.join(shuffled(members), "sk_beneficiario", "left")
             .join(employers, "sk_empresa", "left")
             .join(plans, "sk_plano", "left"))
    attrs = attrs.select(*[F.col(k).alias(f"__{k}") for k in keys],
                         *[c for c in attrs.columns if c not in keys])
    cond = None
    for k in keys:
        eq = facts[k].eqNullSafe(attrs[f"__{k}"])
        cond = eq if cond is None else cond & eq
    # the event dimension holds the observed (type, specialty) pairs: small at any scale
    df = facts.join(shuffled(attrs), cond, "inner").join(events, "sk_evento_saude")
    return df.select("evento_id", "beneficiario_id", "valor_sinistro", "tipo_evento", "especialidade",
                     "grupo_evento", "flag_ps_evitavel", "sexo", "idade", "faixa_etaria", "tipo_beneficiario",
                     "empresa_nome", "setor", "porte", "uf", "plano_nome", "operadora_nome", "segmentacao",
                     "acomodacao", "flag_coparticipacao", "preco_vida_mes")


def claim_events(model: Mapping[str, DataFrame]) -> DataFrame:
    """The claim fact with its event attributes: all that reports by event, specialty or group need."""
    events = model["dim_evento_saude"].select("sk_evento_saude", "tipo_evento", "especialidade", "grupo_evento",
                                              "flag_ps_evitavel")
    claims = model["fct_utilizacao"].select("sk_evento_saude", "sk_beneficiario", "valor_sinistro")
    return claims.join(events, "sk_evento_saude").drop("sk_evento_saude")


def member_er_use(model: Mapping[str, DataFrame]) -> DataFrame:
    """Per claimant member: avoidable emergency visits (evitaveis) and hospital admissions (internacoes).

    Claims are counted per member key first; the member dimension is joined to those counts, which also
    brings the rows of a member listed twice together.
    """
    per_key = (claim_events(model).where(F.col("sk_beneficiario").isNotNull()).groupBy("sk_beneficiario")
               .agg(F.count_if(F.col("flag_ps_evitavel")).alias("evitaveis"),
                    F.count_if(F.col("tipo_evento") == ADMISSION).alias("internacoes")))
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id")
    return (per_key.join(shuffled(members), "sk_beneficiario").where(F.col("beneficiario_id").isNotNull())
            .groupBy("beneficiario_id").agg(F.sum("evitaveis").alias("evitaveis"), F.sum("internacoes").alias("internacoes")))


def _by_category(events: DataFrame, by: str) -> DataFrame:
    totals = events.agg(F.count(F.lit(1)).alias("__rows"), F.sum("valor_sinistro").alias("__cost"))
    per = (events.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count("valor_sinistro").alias("qtd"), F.sum("valor_sinistro").cast(SUM_MONEY).alias("custo")))
    return attach_totals(per, totals).select(
        by, "qtd", "custo", D.ratio(F.col("custo"), F.col("qtd")).alias("ticket"),
        D.pct(F.col("qtd"), F.col("__rows")).alias("pct_volume"),
        D.pct(F.col("custo"), F.col("__cost")).alias("pct_custo"))


def cost_by_event_type(events: DataFrame) -> DataFrame:
    """Per event type: non-NULL amounts, cost, mean ticket, % of all claim rows and % of cost."""
    return _by_category(events, "tipo_evento").orderBy(F.desc("custo"), "tipo_evento")


def cost_by_specialty(events: DataFrame) -> DataFrame:
    """Per specialty: volume, cost, ticket and % of cost, with the mean share across specialties."""
    per = _by_category(events, "especialidade").drop("pct_volume")
    mean = per.agg(F.avg("pct_custo").alias("pct_medio"))
    return attach_totals(per, mean).orderBy(F.desc("custo"), "especialidade")


def event_group_savings(events: DataFrame, cut: float = 0.10) -> DataFrame:
    """Per event group: volume, cost, ticket and shares, and the saving from cutting cost by ``cut``."""
    per = _by_category(events, "grupo_evento")
    return per.withColumn("economia", F.col("custo").cast("double") * cut).orderBy(F.desc("custo"))


def er_summary(events: DataFrame) -> DataFrame:
    """Emergency visits and cost, and the avoidable part, as shares of all claims and cost."""
    er = F.col("tipo_evento") == D.EMERGENCY
    av = F.coalesce(F.col("flag_ps_evitavel"), F.lit(False))
    v = F.col("valor_sinistro")
    agg = events.agg(
        F.count(F.lit(1)).alias("__n"), F.sum(v).alias("__c"),
        F.count_if(er).alias("ps_qtd"), F.sum(F.when(er, v)).alias("__psc"),
        F.count_if(av).alias("ev_qtd"), F.sum(F.when(av, v)).alias("__evc"),
        F.avg(F.when(av, v)).alias("__tev"), F.avg(F.when(er & ~av, v)).alias("__tne"))
    return agg.select(
        "ps_qtd", F.coalesce(F.col("__psc"), F.lit(0)).cast(SUM_MONEY).alias("ps_custo"),
        D.pct(F.col("ps_qtd"), F.col("__n")).alias("ps_pct_qtd"), D.pct(F.col("__psc"), F.col("__c")).alias("ps_pct_custo"),
        "ev_qtd", F.coalesce(F.col("__evc"), F.lit(0)).cast(SUM_MONEY).alias("ev_custo"),
        D.pct(F.col("ev_qtd"), F.col("__n")).alias("ev_pct_qtd"), D.pct(F.col("__evc"), F.col("__c")).alias("ev_pct_custo"),
        D.pct(F.col("ev_qtd"), F.col("ps_qtd")).alias("ev_pct_do_ps"),
        F.col("__tev").cast("double").alias("ticket_evitavel"), F.col("__tne").cast("double").alias("ticket_nao_evitavel"))


def er_by_specialty(events: DataFrame) -> DataFrame:
    """Avoidable and other emergency visits per specialty, most avoidable first."""
    er = events.where(F.col("tipo_evento") == D.EMERGENCY)
    return (er.groupBy("especialidade")
            .agg(F.count_if(F.col("flag_ps_evitavel")).alias("evitaveis"),
                 F.count_if(~F.coalesce(F.col("flag_ps_evitavel"), F.lit(False))).alias("nao_evitaveis"),
                 F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("evitaveis"), F.desc("total"), "especialidade"))


def er_recurrence(use: DataFrame) -> DataFrame:
    """Members by number of avoidable emergency visits (one row per count >= 1)."""
    per = use.groupBy(F.col("evitaveis").alias("visitas")).agg(F.count(F.lit(1)).alias("membros"))
    totals = per.agg(F.sum("membros").alias("__members"), F.sum(F.col("visitas") * F.col("membros")).alias("__visits"))
    dist = per.where(F.col("visitas") >= 1)
    return attach_totals(dist, totals).select(
        F.col("visitas").cast("bigint").alias("visitas"), "membros",
        D.pct(F.col("membros"), F.col("__members")).alias("pct_usuarios"),
        D.pct(F.col("visitas") * F.col("membros"), F.col("__visits")).alias("pct_visitas")).orderBy("visitas")


def flag_dependency_check(events: DataFrame) -> DataFrame:
    """Within emergency visits: whether the specialty alone fixes the avoidable flag."""
    er = events.where(F.col("tipo_evento") == D.EMERGENCY)
    out = er.groupBy("especialidade").agg(
        F.countDistinct("flag_ps_evitavel").alias("valores"),
        (F.avg(F.col("flag_ps_evitavel").cast("double")) * 100.0).alias("pct_evitavel"))
    return out.withColumn("determinado", F.col("valores") == 1).orderBy("especialidade")


def er_admission_cascade(claims: DataFrame, members: DataFrame, days: int = 30) -> DataFrame:
    """Avoidable and other emergency visits, and how many are followed by an admission within ``days`` days.

    An admission on the day of the visit does not count, as their order is unknown. Claims are first counted
    per member and day, so the window over a member holds one row a day however many claims the member has.
    """
    er = F.col("tipo_evento") == D.EMERGENCY
    avoidable = D.avoidable_er("tipo_evento", "especialidade")
    daily = (claims.where(F.col("data_evento").isNotNull() & (er | (F.col("tipo_evento") == ADMISSION)))
             .groupBy("beneficiario_id", F.unix_date("data_evento").alias("dia"))
             .agg(F.count_if(er & avoidable).alias("__a"), F.count_if(er & ~avoidable).alias("__o"),
                  F.count_if(F.col("tipo_evento") == ADMISSION).alias("__i"))
             .join(shuffled(members.select("beneficiario_id")), "beneficiario_id", "left_semi"))
    later = Window.partitionBy("beneficiario_id").orderBy("dia").rangeBetween(1, days)
    visits = (daily.withColumn("espera", F.min(F.when(F.col("__i") > 0, F.col("dia"))).over(later) - F.col("dia"))
              .select("beneficiario_id", "espera", F.explode(F.array(
                  F.struct(F.lit(True).alias("flag_ps_evitavel"), F.col("__a").alias("n")),
                  F.struct(F.lit(False).alias("flag_ps_evitavel"), F.col("__o").alias("n")))).alias("v"))
              .select("beneficiario_id", "espera", "v.*").where(F.col("n") > 0))
    per_member = visits.groupBy("flag_ps_evitavel", "beneficiario_id").agg(
        F.sum("n").alias("v"), F.coalesce(F.sum(F.when(F.col("espera").isNotNull(), F.col("n"))), F.lit(0)).alias("s"))
    totals = per_member.groupBy("flag_ps_evitavel").agg(
        F.sum("v").alias("visitas"), F.sum("s").alias("seguidas"), F.count_if(F.col("s") > 0).alias("membros"))
    # at most ``days`` waits for each kind of visit
    waits = visits.where(F.col("espera").isNotNull()).groupBy("flag_ps_evitavel", "espera").agg(F.sum("n").alias("n"))
    kind = Window.partitionBy("flag_ps_evitavel")
    placed = waits.select("flag_ps_evitavel", "espera", F.sum("n").over(kind).alias("total"),
                          F.sum("n").over(kind.orderBy("espera")).alias("upto"))
    median = placed.groupBy("flag_ps_evitavel").agg(
        ((F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("espera")))
          + F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("espera")))) / 2).alias("dias_mediana"))
    return totals.join(median, "flag_ps_evitavel", "left").select(
        "flag_ps_evitavel", "visitas", "seguidas", D.pct(F.col("seguidas"), F.col("visitas")).alias("pct"), "membros",
        "dias_mediana")


def distinct_claimants_approx(model, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct claimant members per (employer, event month), HyperLogLog with ``rsd``.

    Three narrow columns of the claims meet the member and employer ids; each task then sketches its own
    claims, so only sketches are shuffled to the (employer, month) groups, however large one of them is.
    A sketch grows with what it holds, as most groups have a few members only.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # of a full sketch, as a power of two
    k = F.col("sk_data_evento")
    month = F.format_string("%04d-%02d", (k / 10000).cast("int"), (k / 100).cast("int") % 100)
    claims = (model["fct_utilizacao"].where(F.col("sk_empresa").isNotNull() & k.isNotNull())
              .select("sk_empresa", month.alias("ano_mes"), "sk_beneficiario"))
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id")
    employers = model["dim_empresa"].select("sk_empresa", "empresa_id")
    df = claims.join(shuffled(members), "sk_beneficiario", "left").join(employers, "sk_empresa")
    return (df.groupBy("empresa_id", "ano_mes")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("beneficiario_id", F.lit(size))).alias("membros")))


# Reference SQL (DuckDB) over the warehouse CTEs.
CLAIMS_WIDE_SQL = """
SELECT f.evento_id, m.beneficiario_id, f.valor_sinistro, e.tipo_evento, e.especialidade, e.grupo_evento,
       e.flag_ps_evitavel, m.sexo, m.idade, m.faixa_etaria, m.tipo_beneficiario, de.empresa_nome, de.setor, de.porte,
       de.uf, p.plano_nome, p.operadora_nome, p.segmentacao, p.acomodacao, p.flag_coparticipacao, p.preco_vida_mes
FROM fct_utilizacao f JOIN dim_evento_saude e ON f.sk_evento_saude = e.sk_evento_saude
LEFT JOIN dim_beneficiario m ON f.sk_beneficiario = m.sk_beneficiario
LEFT JOIN dim_empresa de ON f.sk_empresa = de.sk_empresa
LEFT JOIN dim_plano p ON f.sk_plano = p.sk_plano
"""

_BY_CATEGORY = """
SELECT {by}, count(valor_sinistro) AS qtd, CAST(sum(valor_sinistro) AS DECIMAL(28,2)) AS custo,
       CAST(sum(valor_sinistro) AS DOUBLE) / count(valor_sinistro) AS ticket,
       count(valor_sinistro) * 100.0 / (SELECT count(*) FROM claims_wide) AS pct_volume,
       CAST(sum(valor_sinistro) AS DOUBLE) * 100 / (SELECT CAST(sum(valor_sinistro) AS DOUBLE) FROM claims_wide) AS pct_custo
FROM claims_wide WHERE {by} IS NOT NULL GROUP BY 1
"""

COST_BY_EVENT_TYPE_SQL = _BY_CATEGORY.replace("{by}", "tipo_evento")

COST_BY_SPECIALTY_SQL = ("SELECT especialidade, qtd, custo, ticket, pct_custo, avg(pct_custo) OVER () AS pct_medio FROM ("
                         + _BY_CATEGORY.replace("{by}", "especialidade") + ")")

EVENT_GROUP_SAVINGS_SQL = ("SELECT *, CAST(custo AS DOUBLE) * 0.10 AS economia FROM ("
                           + _BY_CATEGORY.replace("{by}", "grupo_evento") + ")")

ER_SUMMARY_SQL = """
WITH a AS (SELECT count(*) AS n, sum(valor_sinistro) AS c,
                  count(*) FILTER (WHERE tipo_evento = 'PRONTO-SOCORRO') AS ps_qtd,
                  sum(valor_sinistro) FILTER (WHERE tipo_evento = 'PRONTO-SOCORRO') AS psc,
                  count(*) FILTER (WHERE flag_ps_evitavel) AS ev_qtd,
                  sum(valor_sinistro) FILTER (WHERE flag_ps_evitavel) AS evc,
                  avg(valor_sinistro) FILTER (WHERE flag_ps_evitavel) AS tev,
                  avg(valor_sinistro) FILTER (WHERE tipo_evento = 'PRONTO-SOCORRO' AND NOT flag_ps_evitavel) AS tne
           FROM claims_wide)
SELECT ps_qtd, CAST(coalesce(psc, 0) AS DECIMAL(28,2)) AS ps_custo, ps_qtd * 100.0 / n AS ps_pct_qtd,
       CAST(psc AS DOUBLE) * 100 / CAST(c AS DOUBLE) AS ps_pct_custo,
       ev_qtd, CAST(coalesce(evc, 0) AS DECIMAL(28,2)) AS ev_custo, ev_qtd * 100.0 / n AS ev_pct_qtd,
       CAST(evc AS DOUBLE) * 100 / CAST(c AS DOUBLE) AS ev_pct_custo, ev_qtd * 100.0 / ps_qtd AS ev_pct_do_ps,
       CAST(tev AS DOUBLE) AS ticket_evitavel, CAST(tne AS DOUBLE) AS ticket_nao_evitavel
FROM a
"""

ER_BY_SPECIALTY_SQL = """
SELECT especialidade, count(*) FILTER (WHERE flag_ps_evitavel) AS evitaveis,
       count(*) FILTER (WHERE NOT coalesce(flag_ps_evitavel, false)) AS nao_evitaveis, count(*) AS total
FROM claims_wide WHERE tipo_evento = 'PRONTO-SOCORRO' GROUP BY 1
"""

ER_RECURRENCE_SQL = """
WITH p AS (SELECT beneficiario_id, count(*) FILTER (WHERE flag_ps_evitavel) AS x
           FROM claims_wide WHERE beneficiario_id IS NOT NULL GROUP BY 1)
SELECT CAST(x AS BIGINT) AS visitas, count(*) AS membros, count(*) * 100.0 / (SELECT count(*) FROM p) AS pct_usuarios,
       x * count(*) * 100.0 / (SELECT sum(x) FROM p) AS pct_visitas
FROM p WHERE x >= 1 GROUP BY x
"""

FLAG_DEPENDENCY_CHECK_SQL = """
SELECT especialidade, count(DISTINCT flag_ps_evitavel) AS valores,
       avg(CAST(flag_ps_evitavel AS DOUBLE)) * 100 AS pct_evitavel, count(DISTINCT flag_ps_evitavel) = 1 AS determinado
FROM claims_wide WHERE tipo_evento = 'PRONTO-SOCORRO' GROUP BY 1
"""

ER_ADMISSION_CASCADE_SQL = """
WITH c AS (SELECT u.*, coalesce(tipo_evento = 'PRONTO-SOCORRO' AND especialidade IN ({specialties}), false) AS ev
           FROM silver_utilizacao u
           WHERE data_evento IS NOT NULL AND beneficiario_id IN (SELECT beneficiario_id FROM silver_beneficiarios)),
     v AS (SELECT c.evento_id, c.beneficiario_id, c.ev, min(i.data_evento) - c.data_evento AS espera
           FROM c LEFT JOIN c i ON i.beneficiario_id = c.beneficiario_id AND i.tipo_evento = 'INTERNACAO'
                AND i.data_evento > c.data_evento AND i.data_evento <= c.data_evento + 30
           WHERE c.tipo_evento = 'PRONTO-SOCORRO' GROUP BY c.evento_id, c.beneficiario_id, c.ev, c.data_evento)
SELECT ev AS flag_ps_evitavel, CAST(count(*) AS BIGINT) AS visitas, count(espera) AS seguidas,
       count(espera) * 100.0 / count(*) AS pct, count(DISTINCT beneficiario_id) FILTER (WHERE espera IS NOT NULL) AS membros,
       quantile_cont(CAST(espera AS DOUBLE), 0.5) AS dias_mediana
FROM v GROUP BY 1
""".replace("{specialties}", ", ".join(f"'{s}'" for s in D.AVOIDABLE_ER_SPECIALTIES))
