"""Member segmentation and statistics: features, permutation tests, cohorts and rank tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.aggregates import attach_totals, pearson
from carteira.operators.clustering import kmeans_best_of
from carteira.operators.joins import shuffled
from carteira.operators.ordering import exact_quantiles, stored
from carteira.operators.permutation import permutation_test, permutation_tests, permutation_tests_of_rows
from carteira.operators.stats import chi_square, kruskal_wallis, spearman

SUM_MONEY = "decimal(28,2)"
ATTRIBUTES = ("sexo", "tipo_beneficiario", "faixa_etaria", "flag_coparticipacao", "acomodacao", "porte", "setor",
              "segmentacao", "uf", "operadora_nome")
SCREENED = ("flag_coparticipacao", "tipo_beneficiario", "sexo", "acomodacao", "porte", "setor", "segmentacao", "uf",
            "faixa_etaria", "operadora_nome")
CHI_SQUARE_DIMENSIONS = ("flag_coparticipacao", "setor", "porte", "faixa_etaria", "operadora_nome")
SURGERY = "CIRURGIA"

# Cohort naming rules, first match wins: (minimum mean cost, minimum mean claims, name).
COHORT_RULES = (
    (150_000.0, None, "CRONICO RECORRENTE"),
    (50_000.0, None, "AGUDO ISOLADO"),
    (None, 3.0, "AMBULATORIAL FREQUENTE"),
)
DEFAULT_COHORT = "USO MINIMO"


def member_features(wide: DataFrame) -> DataFrame:
    """One row per claimant member: cost, claims, ticket, avoidable ER visits, age and attributes.

    Attributes come from the member's claim with the smallest evento_id
    (a minimum, which combines map-side, so a member with many claims costs
    one partial row per task). When several rows share that evento_id (a
    member or contract listed twice), the attribute values themselves break
    the tie, so the choice never depends on row order.
    """
    return _features(wide, F.sum("valor_sinistro"), F.count(F.lit(1)), F.count_if(F.col("flag_ps_evitavel")))


def _features(wide: DataFrame, cost: Column, claims: Column, avoidable: Column) -> DataFrame:
    attrs = F.struct(*[F.col(c) for c in ("idade",) + ATTRIBUTES])
    per = (wide.where(F.col("beneficiario_id").isNotNull()).groupBy("beneficiario_id")
           .agg(F.coalesce(cost, F.lit(0)).cast(SUM_MONEY).alias("custo"),
                claims.alias("sinistros"), avoidable.alias("ps_evitavel"),
                F.min(F.struct("evento_id", attrs.alias("a"))).alias("__first")))
    return per.select("beneficiario_id", "custo", "sinistros",
                      D.ratio(F.col("custo"), F.col("sinistros")).alias("ticket"), "ps_evitavel",
                      *[F.col(f"__first.a.{c}").alias(c) for c in ("idade",) + ATTRIBUTES])


def member_features_of_model(model: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`member_features` of all claims in the model, summed per member, employer and plan before attributes join.

    Claims travel once, as short rows, and a member with very many of them is spread over several tasks.
    """
    keys = ["sk_beneficiario", "sk_empresa", "sk_plano"]
    events = model["dim_evento_saude"].select("sk_evento_saude", "flag_ps_evitavel")
    claims = (model["fct_utilizacao"].where(F.col("sk_beneficiario").isNotNull()).join(events, "sk_evento_saude")
              .select(*keys, "evento_id", "valor_sinistro", "flag_ps_evitavel"))
    per_key = claims.hint("rebalance", "sk_beneficiario").groupBy(*keys).agg(
        F.sum("valor_sinistro").alias("valor"), F.count(F.lit(1)).alias("qtd"),
        F.count_if(F.col("flag_ps_evitavel")).alias("evitaveis"),
        # a claim without an id comes before all others
        F.when(F.count("evento_id") == F.count(F.lit(1)), F.min("evento_id")).alias("evento_id"))
    members = model["dim_beneficiario"].select("sk_beneficiario", "beneficiario_id", "sexo", "idade", "faixa_etaria",
                                               "tipo_beneficiario")
    employers = model["dim_empresa"].select("sk_empresa", "setor", "porte", "uf")
    plans = model["dim_plano"].select("sk_plano", "operadora_nome", "segmentacao", "acomodacao", "flag_coparticipacao")
    wide = (per_key.join(shuffled(members), "sk_beneficiario").join(employers, "sk_empresa", "left")
            .join(plans, "sk_plano", "left"))
    return _features(wide, F.sum("valor"), F.sum("qtd"), F.sum("evitaveis"))


def permutation_test_cost(features: DataFrame, label: str = "porte", reps: int = 4000, seed: int = 42) -> DataFrame:
    """Permutation test of mean member cost across the values of ``label``."""
    return permutation_test(features, "beneficiario_id", "custo", label, reps, seed)


def screen_dimensions(features: DataFrame, dims: tuple[str, ...] = SCREENED, reps: int = 4000, seed: int = 42,
                      alpha: float = 0.05) -> DataFrame:
    """Permutation test of cost for each attribute, ranked by effect size."""
    res = permutation_tests(features, "beneficiario_id", "custo", list(dims), reps, seed)
    return res.withColumn("significativo", F.col("p_valor") < alpha).orderBy(F.desc("estatistica"), "dimensao")


def log_standardize_features(features: DataFrame, cols: tuple[str, str] = ("sinistros", "ticket")) -> DataFrame:
    """z-scores of ln(1 + x) with the population deviation; NULL when the deviation is zero."""
    logs = features.select("beneficiario_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])
    stats = logs.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])
    out = attach_totals(logs, stats)
    names = {"sinistros": "z_sinistros", "ticket": "z_ticket"}
    return out.select("beneficiario_id", *[
        F.when(F.col(f"__s_{c}") > 0, (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}")).alias(names.get(c, f"z_{c}"))
        for c in cols])


def cluster_members(scaled: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """k-means on the standardized claim count and ticket (members with a NULL feature excluded)."""
    return kmeans_best_of(scaled, "beneficiario_id", ["z_sinistros", "z_ticket"], k, n_init, seed)


def name_cohorts(clusters: DataFrame, features: DataFrame, rules=COHORT_RULES, default: str = DEFAULT_COHORT) -> DataFrame:
    """Name each cluster from its mean cost and mean claims; several clusters may share a name."""
    df = clusters.join(shuffled(features.select("beneficiario_id", "custo", "sinistros")), "beneficiario_id")
    means = df.groupBy("cluster").agg(F.avg(F.col("custo").cast("double")).alias("__c"), F.avg("sinistros").alias("__s"))
    name = None
    for min_cost, min_claims, label in rules:
        cond = (F.col("__c") > min_cost) if min_cost is not None else (F.col("__s") > min_claims)
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    named = means.select("cluster", name.otherwise(F.lit(default)).alias("coorte"))
    return clusters.join(F.broadcast(named), "cluster").select("beneficiario_id", "cluster", "coorte")


def _with_features(cohorts: DataFrame, features: DataFrame) -> DataFrame:
    return cohorts.join(shuffled(features), "beneficiario_id")


def cohort_profile(cohorts: DataFrame, features: DataFrame) -> DataFrame:
    """Per cohort: size, mean claims, ticket, cost, age and avoidable visits; shares of members and cost."""
    df = _with_features(cohorts, features)
    totals = df.agg(F.count(F.lit(1)).alias("__n"), F.sum("custo").alias("__c"))
    per = df.groupBy("coorte").agg(
        F.count(F.lit(1)).alias("membros"), F.avg("sinistros").alias("sinistros_medio"),
        F.avg("ticket").alias("ticket_medio"), F.avg(F.col("custo").cast("double")).alias("custo_medio"),
        F.avg("idade").alias("idade_media"), F.avg("ps_evitavel").alias("ps_evitavel_medio"),
        F.sum("custo").alias("__cc"))
    return attach_totals(per, totals).select(
        "coorte", "membros", "sinistros_medio", "ticket_medio", "custo_medio", "idade_media", "ps_evitavel_medio",
        D.pct(F.col("membros"), F.col("__n")).alias("pct_membros"), D.pct(F.col("__cc"), F.col("__c")).alias("pct_custo")
    ).orderBy("coorte")


def cohort_composition(cohorts: DataFrame, features: DataFrame, by: str = "faixa_etaria") -> DataFrame:
    """Cohort x category percentages, each cohort summing to 100; empty cells are 0."""
    df = _with_features(cohorts, features).where(F.col(by).isNotNull())
    counts = df.groupBy("coorte", by).agg(F.count(F.lit(1)).alias("__c"))
    sizes = counts.groupBy("coorte").agg(F.sum("__c").alias("__t"))
    cohorts_seen = _with_features(cohorts, features).select("coorte").distinct()
    values = counts.select(by).distinct()
    # every cohort x every category seen: both sides are small distinct sets
    grid = cohorts_seen.join(values, how="inner", on=F.lit(True))
    out = grid.join(counts, ["coorte", by], "left").join(sizes, "coorte", "left")
    return out.select("coorte", F.col(by).alias(by), F.coalesce(D.pct(F.col("__c"), F.col("__t")), F.lit(0.0)).alias("pct")
                      ).orderBy("coorte", by)


def cohort_chi_square(cohorts: DataFrame, features: DataFrame, dims: tuple[str, ...] = CHI_SQUARE_DIMENSIONS) -> DataFrame:
    """Chi-square test of independence of cohort from each attribute.

    Members are counted once per cohort and combination of attributes; every test adds up these few counts.
    """
    counts = stored(_with_features(cohorts, features).groupBy("coorte", *dims).agg(F.count(F.lit(1)).alias("membros")))
    parts = [chi_square(counts, "coorte", d, "membros").select(F.lit(d).alias("dimensao"), "*") for d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def age_spearman(features: DataFrame) -> DataFrame:
    """Spearman correlation of age with claim count and with cost."""
    a = spearman(features, "idade", "sinistros").select(F.lit("sinistros").alias("variavel"), "*")
    b = spearman(features, "idade", "custo").select(F.lit("custo").alias("variavel"), "*")
    return a.unionByName(b)


def surgery_kruskal_wallis(events: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of surgery claim amounts across specialties."""
    return kruskal_wallis(events.where(F.col("tipo_evento") == SURGERY), "especialidade", "valor_sinistro")


def er_admission_correlation(use: DataFrame) -> DataFrame:
    """Spearman correlation between a member's avoidable ER visits and admissions (time order ignored)."""
    return spearman(use, "evitaveis", "internacoes")


def cohort_hospital_share(cohorts: DataFrame, wide: DataFrame) -> DataFrame:
    """Hospital (admission and surgery) share of each cohort's claim cost."""
    # claims are summed per member, in each task already, before they meet the cohorts
    per_member = wide.groupBy("beneficiario_id").agg(
        F.sum(F.when(F.col("grupo_evento") == "HOSPITALAR", F.col("valor_sinistro"))).alias("hospitalar"),
        F.sum("valor_sinistro").alias("custo"))
    df = per_member.join(shuffled(cohorts.select("beneficiario_id", "coorte")), "beneficiario_id")
    return (df.groupBy("coorte")
            .agg(D.pct(F.sum("hospitalar"), F.sum("custo")).alias("pct_hospitalar"))
            .orderBy("coorte"))


COPAY_METRICS = ("custo", "sinistros", "ticket", "ELETIVO", "DIAGNOSTICO", "HOSPITALAR")


def copay_comparison(features: DataFrame, wide: DataFrame, reps: int = 4000, seed: int = 42) -> DataFrame:
    """Per-member means with and without co-pay for six use metrics, each with a permutation p-value."""
    groups = ("ELETIVO", "DIAGNOSTICO", "HOSPITALAR")
    counts = (wide.where(F.col("beneficiario_id").isNotNull()).groupBy("beneficiario_id")
              .agg(*[F.count_if(F.col("grupo_evento") == g).alias(g) for g in groups]))
    df = (features.where(F.col("flag_coparticipacao").isNotNull())
          .join(shuffled(counts), "beneficiario_id", "left")
          .select("beneficiario_id", "flag_coparticipacao",
                  *[F.col(c).cast("double").alias(c) for c in ("custo", "sinistros", "ticket")],
                  *[F.coalesce(F.col(g), F.lit(0)).cast("double").alias(g) for g in groups]))
    # one test per metric, so one row per member and metric
    tall = df.select(F.col("beneficiario_id").alias("key"), F.col("flag_coparticipacao").cast("string").alias("label"),
                     F.explode(F.array(*[F.struct(F.lit(i).alias("dim"), F.lit(m).alias("metrica"), F.col(m).alias("x"))
                                         for i, m in enumerate(COPAY_METRICS)])).alias("p")).select("key", "label", "p.*")
    means = tall.groupBy("metrica").agg(
        F.avg(F.when(F.col("label") == "true", F.col("x"))).alias("media_com"),
        F.avg(F.when(F.col("label") == "false", F.col("x"))).alias("media_sem"))
    tests = permutation_tests_of_rows(tall.where("x is not null").select("key", "x", "dim", "label"),
                                      list(COPAY_METRICS), reps, seed)
    return (means.join(tests.select(F.col("dimensao").alias("metrica"), "p_valor"), "metrica", "left")
            .select("metrica", "media_com", "media_sem", "p_valor").orderBy("metrica"))


def insurer_profile(features: DataFrame, wide: DataFrame) -> DataFrame:
    """Per insurer: members, mean and median cost, claims per member and mean plan price per life
    (section ``perfil``); Kruskal-Wallis tests of cost, claims and age across insurers (sections
    ``kruskal_<metric>``); and the Pearson correlation of plan price with member cost
    (section ``correlacao_preco_custo``). The member's plan price is the one of its first claim."""
    df = features.where(F.col("operadora_nome").isNotNull())
    prices = (wide.where(F.col("beneficiario_id").isNotNull()).groupBy("beneficiario_id")
              .agg(F.min(F.struct("evento_id", "preco_vida_mes"))["preco_vida_mes"].cast("double").alias("preco")))
    df = stored(df.select("beneficiario_id", "operadora_nome", "custo", "sinistros", "idade")
                .join(shuffled(prices), "beneficiario_id", "left"))  # read again by every section
    per = df.groupBy("operadora_nome").agg(
        F.count(F.lit(1)).alias("membros"), F.avg(F.col("custo").cast("double")).alias("custo_medio"),
        F.avg("sinistros").alias("sinistros_por_membro"), F.avg("preco").alias("preco_medio"))
    med = exact_quantiles(df, "custo", [0.5], group="operadora_nome").select(
        "operadora_nome", F.col("quantile").alias("custo_mediano"))
    empty = [F.lit(None).cast("double").alias(c) for c in ("custo_medio", "custo_mediano", "sinistros_por_membro",
                                                          "preco_medio")]
    out = per.join(med, "operadora_nome", "left").select(
        F.lit("perfil").alias("secao"), "operadora_nome", "membros", "custo_medio", "custo_mediano",
        "sinistros_por_membro", "preco_medio", F.lit(None).cast("double").alias("estatistica"),
        F.lit(None).cast("double").alias("p_valor"))
    for metric in ("custo", "sinistros", "idade"):
        kw = kruskal_wallis(df, "operadora_nome", metric)
        out = out.unionByName(kw.select(F.lit(f"kruskal_{metric}").alias("secao"),
                                        F.lit(None).cast("string").alias("operadora_nome"),
                                        F.col("n").alias("membros"), *empty, F.col("h").alias("estatistica"),
                                        "p_valor"))
    corr = df.where(F.col("preco").isNotNull()).agg(F.count(F.lit(1)).alias("membros"),
                                                    pearson("preco", "custo").alias("estatistica"))
    out = out.unionByName(corr.select(F.lit("correlacao_preco_custo").alias("secao"),
                                      F.lit(None).cast("string").alias("operadora_nome"), "membros", *empty,
                                      "estatistica", F.lit(None).cast("double").alias("p_valor")))
    return out.orderBy("secao", "operadora_nome")


__all__ = ["member_features", "member_features_of_model", "permutation_test_cost", "screen_dimensions", "log_standardize_features",
           "cluster_members", "name_cohorts", "cohort_profile", "cohort_composition", "cohort_chi_square",
           "age_spearman", "surgery_kruskal_wallis", "er_admission_correlation", "cohort_hospital_share",
           "copay_comparison", "insurer_profile", "pearson", "spearman"]


# Reference SQL (DuckDB) over the warehouse CTEs (claims_wide as defined for the utilisation reports).
_TIE_SQL = ("printf('%020d', evento_id) || '|' || " + " || '|' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(1))" for c in ("idade",) + ATTRIBUTES))

MEMBER_FEATURES_SQL = f"""
SELECT beneficiario_id, CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS custo, count(*) AS sinistros,
       CAST(coalesce(sum(valor_sinistro), 0) AS DOUBLE) / count(*) AS ticket,
       count(*) FILTER (WHERE flag_ps_evitavel) AS ps_evitavel,
       arg_min_null(idade, {_TIE_SQL}) AS idade, arg_min_null(sexo, {_TIE_SQL}) AS sexo,
       arg_min_null(tipo_beneficiario, {_TIE_SQL}) AS tipo_beneficiario,
       arg_min_null(faixa_etaria, {_TIE_SQL}) AS faixa_etaria,
       arg_min_null(flag_coparticipacao, {_TIE_SQL}) AS flag_coparticipacao,
       arg_min_null(acomodacao, {_TIE_SQL}) AS acomodacao, arg_min_null(porte, {_TIE_SQL}) AS porte,
       arg_min_null(setor, {_TIE_SQL}) AS setor, arg_min_null(segmentacao, {_TIE_SQL}) AS segmentacao,
       arg_min_null(uf, {_TIE_SQL}) AS uf, arg_min_null(operadora_nome, {_TIE_SQL}) AS operadora_nome
FROM claims_wide WHERE beneficiario_id IS NOT NULL GROUP BY beneficiario_id
"""

LOG_STANDARDIZE_FEATURES_SQL = """
WITH l AS (SELECT beneficiario_id, CASE WHEN sinistros > -1 THEN ln(1 + sinistros) END AS a,
                  CASE WHEN ticket > -1 THEN ln(1 + ticket) END AS b FROM member_features),
     s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb FROM l)
SELECT beneficiario_id, CASE WHEN sa > 0 THEN (a - ma) / sa END AS z_sinistros,
       CASE WHEN sb > 0 THEN (b - mb) / sb END AS z_ticket
FROM l, s
"""
