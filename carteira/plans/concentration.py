"""Cost concentration and high-cost claimants, over all claims (no date window).

Ordering by cost uses the range-partitioned numbering (no single-partition
window); the Gini index uses average ranks over distinct costs; shares of the
top k are one conditional aggregate once the member count is known.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.aggregates import attach_totals, histogram_quantile
from carteira.operators.joins import shuffled
from carteira.operators.ordering import average_ranks, exact_quantiles, number_rows

SUM_MONEY = "decimal(28,2)"
HCC, REST, RATIO = "HCC", "DEMAIS", "RAZAO"
TOP_PERCENTS = (1, 2, 5, 10, 20, 50)


def _claims_of(members: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Claims with event attributes (inner join) and those that ``members`` has by member key (left join)."""
    events = model["dim_evento_saude"].select("sk_evento_saude", "tipo_evento", "especialidade", "grupo_evento",
                                              "flag_ps_evitavel")
    claims = model["fct_utilizacao"].select("sk_beneficiario", "sk_evento_saude", "evento_id", "valor_sinistro")
    # events last: claims travel to their members with a short key instead of its texts
    return claims.join(shuffled(members), "sk_beneficiario", "left").join(events, "sk_evento_saude")


def claims_with_member(model: Mapping[str, DataFrame]) -> DataFrame:
    """Claims with event attributes (inner join) and the claimant's member attributes (left join)."""
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id", "sexo", "idade",
                                               "faixa_etaria", "tipo_beneficiario", "data_adesao",
                                               "data_cancelamento", "flag_ativo")
    df = _claims_of(members, model)
    return df.select("evento_id", "valor_sinistro", "tipo_evento", "especialidade", "grupo_evento",
                     "flag_ps_evitavel", "beneficiario_id", "sexo", "idade", "faixa_etaria", "tipo_beneficiario",
                     "data_adesao", "data_cancelamento", "flag_ativo")


def member_cost(claims: DataFrame) -> DataFrame:
    """Cost (NULL as 0) and count of non-NULL amounts per claimant member; orphans dropped."""
    return (claims.where(F.col("beneficiario_id").isNotNull())
            .groupBy("beneficiario_id")
            .agg(F.coalesce(F.sum("valor_sinistro"), F.lit(0)).cast(SUM_MONEY).alias("custo"),
                 F.count("valor_sinistro").alias("sinistros")))


def member_cost_of_model(model: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`member_cost` of all claims in the model, summed per member key before they meet the members."""
    per_key = (model["fct_utilizacao"].where(F.col("sk_beneficiario").isNotNull() & F.col("sk_evento_saude").isNotNull())
               .groupBy("sk_beneficiario")
               .agg(F.sum("valor_sinistro").alias("valor"), F.count("valor_sinistro").alias("qtd")))
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id").where("beneficiario_id IS NOT NULL")
    return (per_key.join(shuffled(members), "sk_beneficiario").groupBy("beneficiario_id")
            .agg(F.coalesce(F.sum("valor"), F.lit(0)).cast(SUM_MONEY).alias("custo"), F.sum("qtd").alias("sinistros")))


def ranked_member_cost(costs: DataFrame) -> DataFrame:
    """Members with their position by cost, most expensive first, and the cost accumulated up to it."""
    return number_rows(costs, [F.desc("custo"), F.asc("beneficiario_id")], "posicao",
                       running_sum="custo", running_name="acumulado")


def lorenz_curve(ranked: DataFrame) -> DataFrame:
    """Cumulative % of members and of cost, most expensive first, from (0, 0) to (100, 100)."""
    totals = ranked.agg(F.count(F.lit(1)).alias("__n"), F.sum("custo").alias("__total"))
    curve = attach_totals(ranked, totals).select(
        F.col("posicao").cast("bigint").alias("posicao"),
        D.pct(F.col("posicao"), F.col("__n")).alias("pct_membros"),
        D.pct(F.col("acumulado"), F.col("__total")).alias("pct_custo"),
    )
    origin = ranked.sparkSession.createDataFrame([(0, 0.0, 0.0)], "posicao bigint, pct_membros double, pct_custo double")
    return origin.unionByName(curve)


def top_cost_share(ranked: DataFrame, percents: tuple[int, ...] = TOP_PERCENTS) -> DataFrame:
    """Share of cost held by the top max(1, ceil(n p / 100)) members, for each p (exact integer cut)."""
    totals = ranked.agg(F.count(F.lit(1)).alias("__n"), F.sum("custo").alias("__total"))
    ranked = attach_totals(ranked, totals)
    cut = {p: F.greatest(F.lit(1), F.floor((F.col("__n") * p + 99) / 100)) for p in percents}
    agg = ranked.groupBy("__n", "__total").agg(
        *[F.sum(F.when(F.col("posicao") <= cut[p], F.col("custo"))).alias(f"s{p}") for p in percents])
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.greatest(F.lit(1), F.floor((F.col("__n") * p + 99) / 100)).alias("k"),
                 F.col(f"s{p}").alias("s")) for p in percents]))
    out = agg.select("__total", rows.alias("r")).select("__total", "r.*")
    return out.select(F.col("p").cast("int").alias("p"), F.col("k").cast("bigint").alias("k"),
                      D.pct(F.col("s"), F.col("__total")).alias("pct_custo")).orderBy("p")


def member_cost_gini(costs: DataFrame) -> DataFrame:
    """Gini index 2 sum(i x_i) / (n sum x) - (n + 1) / n over costs ascending; NULL if sum x is 0.

    Tied costs share their average rank, which leaves sum(i x_i) unchanged.
    """
    ranked = average_ranks(costs, "custo", "__r")
    agg = ranked.agg(F.sum(F.col("__r") * F.col("custo").cast("double")).alias("__sx"),
                     F.count(F.lit(1)).alias("__n"), F.sum(F.col("custo").cast("double")).alias("__t"))
    n = F.col("__n").cast("double")
    return agg.select(F.when(F.col("__t") != 0,
                             2.0 * F.col("__sx") / (n * F.col("__t")) - (n + 1) / n).alias("gini"))


def population_for_half_cost(curve: DataFrame, share: float = 50.0) -> DataFrame:
    """% of members whose cumulative cost stays within ``share`` % (the crossing member excluded)."""
    body = curve.where(F.col("posicao") >= 1)
    return body.agg(D.pct(F.count_if(F.col("pct_custo") <= share), F.count(F.lit(1))).alias("pct_membros"))


def _labelled(df: DataFrame, ranked: DataFrame, pct: int) -> DataFrame:
    totals = ranked.agg(F.count(F.lit(1)).alias("__n"))
    top = (attach_totals(ranked, totals).where(F.col("posicao") <= F.floor((F.col("__n") * pct + 99) / 100))
           .select("beneficiario_id", F.lit(HCC).alias("__g")))
    return df.join(shuffled(top), "beneficiario_id", "left")


def high_cost_claim_flags(claims: DataFrame, ranked: DataFrame, pct: int = 5) -> DataFrame:
    """Label each claim HCC when its member is among the top ceil(n pct / 100) by cost, else DEMAIS."""
    return _flag_columns(_labelled(claims, ranked, pct))


def high_cost_claim_flags_of_model(model: Mapping[str, DataFrame], ranked: DataFrame, pct: int = 5) -> DataFrame:
    """:func:`high_cost_claim_flags` of all claims in the model; members are labelled before the claims meet them."""
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id", "sexo", "idade", "faixa_etaria",
                                               "tipo_beneficiario", "flag_ativo")
    return _flag_columns(_claims_of(_labelled(members, ranked, pct), model))


def _flag_columns(df: DataFrame) -> DataFrame:
    return df.select("evento_id", "beneficiario_id", "valor_sinistro", "tipo_evento", "especialidade", "idade",
                     "faixa_etaria", "sexo", "tipo_beneficiario", "flag_ativo",
                     F.coalesce(F.col("__g"), F.lit(REST)).alias("grupo"))


def frequency_severity(flags: DataFrame) -> DataFrame:
    """Members, claims and cost per group with frequency, severity and cost per member, plus ratios."""
    df = flags.where(F.col("beneficiario_id").isNotNull())
    per = (df.groupBy("grupo")
           .agg(F.countDistinct("beneficiario_id").alias("membros"),
                F.count("valor_sinistro").alias("sinistros"),
                F.coalesce(F.sum("valor_sinistro"), F.lit(0)).cast(SUM_MONEY).alias("custo")))
    per = per.select("grupo", "membros", "sinistros", "custo",
                     D.ratio(F.col("sinistros"), F.col("membros")).alias("frequencia"),
                     D.ratio(F.col("custo"), F.col("sinistros")).alias("severidade"),
                     D.ratio(F.col("custo"), F.col("membros")).alias("custo_membro"))
    h, r = per.where(F.col("grupo") == HCC).alias("h"), per.where(F.col("grupo") == REST).alias("r")
    ratio = h.join(r, how="full", on=F.lit(True)).select(
        F.lit(RATIO).alias("grupo"), F.lit(None).cast("bigint").alias("membros"),
        F.lit(None).cast("bigint").alias("sinistros"), F.lit(None).cast(SUM_MONEY).alias("custo"),
        *[F.try_divide(F.col(f"h.{c}"), F.col(f"r.{c}")).alias(c) for c in ("frequencia", "severidade", "custo_membro")])
    return per.unionByName(ratio)


def age_histogram_by_group(flags: DataFrame, lo: int = 5, hi: int = 70, width: int = 5) -> DataFrame:
    """Claim-weighted age density per group in ``width``-year bins over [lo, hi], the last bin closed."""
    bins = (hi - lo) // width
    inside = flags.where(F.col("idade").between(lo, hi))
    b = F.least(F.floor((F.col("idade") - lo) / width), F.lit(bins - 1))
    counts = inside.groupBy("grupo", (F.lit(lo) + b * width).cast("int").alias("bin_inicio")).agg(
        F.count(F.lit(1)).alias("__c"))
    grid = flags.sparkSession.createDataFrame(
        [(g, lo + i * width) for g in (HCC, REST) for i in range(bins)], "grupo string, bin_inicio int")
    totals = inside.groupBy("grupo").agg(F.count(F.lit(1)).alias("__t"))
    df = grid.join(counts, ["grupo", "bin_inicio"], "left").join(totals, "grupo", "left")
    return df.select("grupo", "bin_inicio",
                     F.coalesce(F.try_divide(F.coalesce(F.col("__c"), F.lit(0)).cast("double"),
                                             F.col("__t") * float(width)), F.lit(0.0)).alias("densidade")
                     ).orderBy("grupo", "bin_inicio")


def median_age_by_group(flags: DataFrame) -> DataFrame:
    """Exact claim-weighted median age per group (ages are counted once per value first)."""
    return histogram_quantile(flags, "idade", 0.5, group="grupo", name="idade_mediana").orderBy("grupo")


def _group_mix(flags: DataFrame, by: str) -> DataFrame:
    cost = flags.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.sum(F.when(F.col("grupo") == HCC, F.col("valor_sinistro"))).alias("__h"),
        F.sum(F.when(F.col("grupo") == REST, F.col("valor_sinistro"))).alias("__r"))
    totals = flags.agg(F.sum(F.when(F.col("grupo") == HCC, F.col("valor_sinistro"))).alias("__th"),
                       F.sum(F.when(F.col("grupo") == REST, F.col("valor_sinistro"))).alias("__tr"))
    return attach_totals(cost, totals).select(
        by, D.pct(F.col("__h"), F.col("__th")).alias("pct_hcc"), D.pct(F.col("__r"), F.col("__tr")).alias("pct_demais"))


def cost_mix_by_event_type(flags: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Each event type's share of its group's cost, kept when above ``min_pct`` in either group."""
    mix = _group_mix(flags, "tipo_evento").select(
        "tipo_evento", F.coalesce("pct_hcc", F.lit(0.0)).alias("pct_hcc"),
        F.coalesce("pct_demais", F.lit(0.0)).alias("pct_demais"))
    return mix.where(F.greatest("pct_hcc", "pct_demais") > min_pct).orderBy(F.desc("pct_hcc"), "tipo_evento")


def cost_mix_gap_by_specialty(flags: DataFrame) -> DataFrame:
    """HCC share minus the rest's share of cost per specialty, in points."""
    mix = _group_mix(flags, "especialidade")
    return mix.withColumn("gap", F.col("pct_hcc") - F.col("pct_demais")).orderBy(F.desc_nulls_last("gap"),
                                                                                   "especialidade")


def member_cost_distribution(costs: DataFrame) -> DataFrame:
    """Median, mean, 90th percentile (linear interpolation) and maximum cost per member."""
    q = exact_quantiles(costs, "custo", [0.5, 0.9])
    wide = q.groupBy().agg(F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("mediana"),
                           F.max(F.when(F.col("prob") == 0.9, F.col("quantile"))).alias("p90"))
    stats = costs.agg(F.avg(F.col("custo").cast("double")).alias("media"),
                      F.max(F.col("custo").cast("double")).alias("maximo"))
    return attach_totals(wide, stats).select("mediana", "media", "p90", "maximo")


def member_cost_quantiles_approx(costs: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                                 rel_error: float = 0.001) -> DataFrame:
    """Approximate cost percentiles (Greenwald-Khanna sketch, rank error within rel_error x n)."""
    acc = int(round(1.0 / rel_error))
    agg = costs.agg(F.percentile_approx(F.col("custo").cast("double"), list(probs), acc).alias("__q"))
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probabilidade"),
                                  F.col("__q").alias("valor")))
    return agg.select(rows.alias("r")).select(F.col("r.probabilidade").alias("probabilidade"),
                                              F.col("r.valor").alias("valor"))


def _cost_by_attribute(flags: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """Cost per group for each value of each attribute (label -> column), with its share of the group's cost.

    Claims without a value stay out of that attribute's shares. Claims are summed per combination of
    attributes first, so only those few sums are repeated for each attribute.
    """
    v = F.col("valor_sinistro")
    sums = flags.groupBy(*attributes.values()).agg(
        F.sum(F.when(F.col("grupo") == HCC, v)).alias("__h"), F.sum(F.when(F.col("grupo") == REST, v)).alias("__r"))
    tall = sums.select("__h", "__r", F.explode(F.array(*[
        F.struct(F.lit(label).alias("dimensao"), F.col(c).alias("valor")) for label, c in attributes.items()])).alias("d"))
    per = (tall.where(F.col("d.valor").isNotNull()).groupBy("d.dimensao", "d.valor")
           .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(name)
                  for c, name in (("__h", "custo_hcc"), ("__r", "custo_demais"))]))
    whole = Window.partitionBy("dimensao")  # a handful of values each
    return per.select("dimensao", "valor", "custo_hcc", "custo_demais",
                      D.pct(F.col("custo_hcc"), F.sum("custo_hcc").over(whole)).alias("pct_hcc"),
                      D.pct(F.col("custo_demais"), F.sum("custo_demais").over(whole)).alias("pct_demais"))


def high_cost_cost_mix(flags: DataFrame) -> DataFrame:
    """Cost of high-cost claimants and of the rest by age band and by sex; shares add up to 100 per group."""
    return _cost_by_attribute(flags, {"FAIXA_ETARIA": "faixa_etaria", "SEXO": "sexo"})


def high_cost_demographics(flags: DataFrame) -> DataFrame:
    """HCC against the rest as long rows (dimensao, valor, hcc, demais).

    ``faixa_etaria``, ``sexo`` and ``tipo_beneficiario`` give shares of the group's cost; ``idade_media`` and
    ``pct_cancelados`` describe its members, each counted once.
    """
    df = flags.where(F.col("beneficiario_id").isNotNull())
    shares = _cost_by_attribute(df, {c: c for c in ("faixa_etaria", "sexo", "tipo_beneficiario")}).select(
        "dimensao", "valor", F.col("pct_hcc").alias("hcc"), F.col("pct_demais").alias("demais"))
    members = df.groupBy("grupo", "beneficiario_id").agg(F.max("idade").alias("idade"), F.max("flag_ativo").alias("ativo"))
    hcc, rest = F.col("grupo") == HCC, F.col("grupo") == REST
    summary = members.agg(*[x for name, group in (("hcc", hcc), ("demais", rest)) for x in (
        F.avg(F.when(group, F.col("idade"))).alias(f"{name}_idade"),
        D.pct(F.count_if(group & ~F.col("ativo")), F.count_if(group)).alias(f"{name}_canc"))])
    extra = summary.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("dimensao"), F.lit(None).cast("string").alias("valor"),
                 F.col(f"hcc_{c}").alias("hcc"), F.col(f"demais_{c}").alias("demais"))
        for label, c in (("idade_media", "idade"), ("pct_cancelados", "canc"))])).alias("r")).select("r.*")
    return shares.unionByName(extra).orderBy("dimensao", "valor")


# Reference SQL (DuckDB) over the warehouse CTEs.
CLAIMS_WITH_MEMBER_SQL = """
SELECT f.evento_id, f.valor_sinistro, e.tipo_evento, e.especialidade, e.grupo_evento, e.flag_ps_evitavel,
       m.beneficiario_id, m.sexo, m.idade, m.faixa_etaria, m.tipo_beneficiario, m.data_adesao, m.data_cancelamento,
       m.flag_ativo
FROM fct_utilizacao f JOIN dim_evento_saude e ON f.sk_evento_saude = e.sk_evento_saude
LEFT JOIN dim_beneficiario m ON f.sk_beneficiario = m.sk_beneficiario
"""

MEMBER_COST_SQL = """
SELECT beneficiario_id, CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS custo, count(valor_sinistro) AS sinistros
FROM claims_with_member WHERE beneficiario_id IS NOT NULL GROUP BY 1
"""

LORENZ_CURVE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY custo DESC, beneficiario_id) AS posicao,
                  sum(custo) OVER (ORDER BY custo DESC, beneficiario_id ROWS UNBOUNDED PRECEDING) AS acumulado
           FROM member_cost)
SELECT CAST(0 AS BIGINT) AS posicao, 0.0 AS pct_membros, 0.0 AS pct_custo
UNION ALL
SELECT posicao, posicao * 100.0 / (SELECT count(*) FROM member_cost),
       CAST(acumulado AS DOUBLE) * 100 / (SELECT CAST(sum(custo) AS DOUBLE) FROM member_cost)
FROM r
"""

TOP_COST_SHARE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY custo DESC, beneficiario_id) AS posicao, custo FROM member_cost),
     n AS (SELECT count(*) AS n, sum(custo) AS t FROM member_cost),
     p AS (SELECT p, greatest(1, (n * p + 99) // 100) AS k FROM n, (VALUES (1), (2), (5), (10), (20), (50)) AS v(p))
SELECT CAST(p.p AS INTEGER) AS p, CAST(p.k AS BIGINT) AS k,
       CAST(sum(r.custo) AS DOUBLE) * 100 / (SELECT CAST(t AS DOUBLE) FROM n) AS pct_custo
FROM p JOIN r ON r.posicao <= p.k GROUP BY p.p, p.k
"""

MEMBER_COST_GINI_SQL = """
WITH r AS (SELECT CAST(custo AS DOUBLE) AS x, row_number() OVER (ORDER BY custo) AS i FROM member_cost)
SELECT CASE WHEN sum(x) <> 0 THEN 2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1.0) / count(*) END AS gini FROM r
"""

POPULATION_FOR_HALF_COST_SQL = """
SELECT count(*) FILTER (WHERE pct_custo <= 50) * 100.0 / count(*) AS pct_membros FROM lorenz_curve WHERE posicao >= 1
"""

HIGH_COST_CLAIM_FLAGS_SQL = """
WITH r AS (SELECT beneficiario_id, row_number() OVER (ORDER BY custo DESC, beneficiario_id) AS posicao FROM member_cost),
     h AS (SELECT beneficiario_id FROM r WHERE posicao <= ((SELECT count(*) FROM member_cost) * 5 + 99) // 100)
SELECT c.evento_id, c.beneficiario_id, c.valor_sinistro, c.tipo_evento, c.especialidade, c.idade, c.faixa_etaria, c.sexo,
       c.tipo_beneficiario, c.flag_ativo,
       CASE WHEN c.beneficiario_id IN (SELECT beneficiario_id FROM h) THEN 'HCC' ELSE 'DEMAIS' END AS grupo
FROM claims_with_member c
"""

FREQUENCY_SEVERITY_SQL = """
WITH g AS (SELECT grupo, count(DISTINCT beneficiario_id) AS membros, count(valor_sinistro) AS sinistros,
                  CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS custo
           FROM high_cost_claim_flags WHERE beneficiario_id IS NOT NULL GROUP BY grupo),
     m AS (SELECT *, sinistros / membros AS frequencia, CAST(custo AS DOUBLE) / sinistros AS severidade,
                  CAST(custo AS DOUBLE) / membros AS custo_membro FROM g)
SELECT grupo, membros, sinistros, custo, frequencia, severidade, custo_membro FROM m
UNION ALL
SELECT 'RAZAO', NULL, NULL, NULL, h.frequencia / d.frequencia, h.severidade / d.severidade, h.custo_membro / d.custo_membro
FROM m h, m d WHERE h.grupo = 'HCC' AND d.grupo = 'DEMAIS'
"""

AGE_HISTOGRAM_BY_GROUP_SQL = """
WITH i AS (SELECT grupo, 5 + 5 * least(CAST(floor((idade - 5) / 5) AS INTEGER), 12) AS bin_inicio
           FROM high_cost_claim_flags WHERE idade BETWEEN 5 AND 70),
     t AS (SELECT grupo, count(*) AS n FROM i GROUP BY grupo),
     c AS (SELECT grupo, bin_inicio, count(*) AS n FROM i GROUP BY 1, 2),
     grid AS (SELECT g.grupo, CAST(5 + 5 * b.b AS INTEGER) AS bin_inicio
              FROM (VALUES ('HCC'), ('DEMAIS')) AS g(grupo), range(13) AS b(b))
SELECT grid.grupo, grid.bin_inicio, coalesce(CAST(c.n AS DOUBLE) / (t.n * 5), 0.0) AS densidade
FROM grid LEFT JOIN c ON grid.grupo = c.grupo AND grid.bin_inicio = c.bin_inicio LEFT JOIN t ON grid.grupo = t.grupo
"""

MEDIAN_AGE_BY_GROUP_SQL = """
SELECT grupo, quantile_cont(idade, 0.5) AS idade_mediana FROM high_cost_claim_flags WHERE idade IS NOT NULL GROUP BY grupo
"""

_MIX = """
WITH t AS (SELECT sum(valor_sinistro) FILTER (WHERE grupo = 'HCC') AS th,
                  sum(valor_sinistro) FILTER (WHERE grupo = 'DEMAIS') AS tr FROM high_cost_claim_flags),
     c AS (SELECT {by}, sum(valor_sinistro) FILTER (WHERE grupo = 'HCC') AS h,
                  sum(valor_sinistro) FILTER (WHERE grupo = 'DEMAIS') AS r
           FROM high_cost_claim_flags WHERE {by} IS NOT NULL GROUP BY 1),
     m AS (SELECT {by}, CAST(h AS DOUBLE) * 100 / CAST(th AS DOUBLE) AS pct_hcc,
                  CAST(r AS DOUBLE) * 100 / CAST(tr AS DOUBLE) AS pct_demais FROM c, t)
"""

COST_MIX_BY_EVENT_TYPE_SQL = _MIX.replace("{by}", "tipo_evento") + """
SELECT tipo_evento, coalesce(pct_hcc, 0.0) AS pct_hcc, coalesce(pct_demais, 0.0) AS pct_demais FROM m
WHERE greatest(coalesce(pct_hcc, 0.0), coalesce(pct_demais, 0.0)) > 1
"""

COST_MIX_GAP_BY_SPECIALTY_SQL = _MIX.replace("{by}", "especialidade") + """
SELECT especialidade, pct_hcc, pct_demais, pct_hcc - pct_demais AS gap FROM m
"""

MEMBER_COST_DISTRIBUTION_SQL = """
SELECT quantile_cont(CAST(custo AS DOUBLE), 0.5) AS mediana, avg(CAST(custo AS DOUBLE)) AS media,
       quantile_cont(CAST(custo AS DOUBLE), 0.9) AS p90, max(CAST(custo AS DOUBLE)) AS maximo
FROM member_cost
"""

HIGH_COST_COST_MIX_SQL = """
WITH t AS (SELECT 'FAIXA_ETARIA' AS dimensao, faixa_etaria AS valor, grupo, valor_sinistro AS v FROM high_cost_claim_flags
           UNION ALL SELECT 'SEXO', sexo, grupo, valor_sinistro FROM high_cost_claim_flags),
     c AS (SELECT dimensao, valor, coalesce(sum(v) FILTER (WHERE grupo = 'HCC'), 0) AS h,
                  coalesce(sum(v) FILTER (WHERE grupo = 'DEMAIS'), 0) AS r
           FROM t WHERE valor IS NOT NULL GROUP BY 1, 2)
SELECT dimensao, valor, CAST(h AS DECIMAL(28,2)) AS custo_hcc, CAST(r AS DECIMAL(28,2)) AS custo_demais,
       CAST(h AS DOUBLE) * 100 / CAST(sum(h) OVER (PARTITION BY dimensao) AS DOUBLE) AS pct_hcc,
       CAST(r AS DOUBLE) * 100 / CAST(sum(r) OVER (PARTITION BY dimensao) AS DOUBLE) AS pct_demais
FROM c
"""
