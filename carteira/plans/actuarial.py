"""Actuarial queries: earned-premium loss ratios, risk bands and the checks behind them.

All windows select accounting months by their yyyyMMdd key, so the filter
reaches the snapshot scan. Facts are aggregated to the employer before any
dimension is attached.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.aggregates import attach_totals, histogram_quantile
from carteira.operators.joins import shuffled
from carteira.operators.ordering import exact_quantiles, number_rows
from carteira.plans import periods
from carteira.plans.facts import claims_between, coverage_months

SUM_MONEY = "decimal(28,2)"
ALERT, CRITICAL = 70.0, 100.0
BAND_OK, BAND_ALERT, BAND_CRITICAL = "ACEITAVEL", "ALERTA", "CRITICO"


def _months_in_window(model: Mapping[str, DataFrame], ref_date: str, months: int) -> DataFrame:
    lo, hi = periods.trailing_month_keys(ref_date, months)
    k = F.col("sk_mes_competencia")
    return model["fct_mensal_contrato"].where((k > lo) & (k <= hi))


def _event_month_bounds(ref_date: str, months: int) -> tuple[int, int]:
    """yyyyMMdd bounds of event dates whose month is one of the window's accounting months."""
    labels = periods.trailing_month_labels(ref_date, months)
    first = dt.date.fromisoformat(labels[0] + "-01")
    last_first = dt.date.fromisoformat(labels[-1] + "-01")
    last = periods.add_months(last_first, 1) - dt.timedelta(days=1)
    return periods.key(first), periods.key(last)


def employer_loss_ratio(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Claims over earned premium per employer across the trailing accounting months, descending.

    Every covered month adds its full premium, claim-free months included;
    claims outside covered months are not counted.
    """
    per_sk = (_months_in_window(model, ref_date, months)
              .groupBy("sk_empresa")
              .agg(F.sum("premio_competencia").alias("p"), F.sum("valor_sinistros_mes").alias("s")))
    emp = model["dim_empresa"].select("sk_empresa", "empresa_id", "empresa_nome")
    out = (per_sk.join(emp, "sk_empresa")
           .groupBy("empresa_id", "empresa_nome")
           .agg(F.sum("p").cast(SUM_MONEY).alias("premio"), F.sum("s").cast(SUM_MONEY).alias("sinistros")))
    out = out.withColumn("sinistralidade", D.pct(F.col("sinistros"), F.col("premio")))
    return out.orderBy(F.desc_nulls_last("sinistralidade"), "empresa_id")


def risk_band(ratio: str = "sinistralidade", alert: float = ALERT, critical: float = CRITICAL):
    r = F.col(ratio)
    return F.when(r >= critical, F.lit(BAND_CRITICAL)).when(r >= alert, F.lit(BAND_ALERT)).otherwise(F.lit(BAND_OK))


def loss_ratio_risk_bands(loss_ratio: DataFrame, dim_empresa: DataFrame, alert: float = ALERT,
                          critical: float = CRITICAL) -> DataFrame:
    """Band per employer (critical >= 100, alert >= 70, else acceptable; a NULL ratio is acceptable)."""
    emp = dim_empresa.select("empresa_id", D.short_code("empresa_nome").alias("codigo"), "setor", "porte")
    return loss_ratio.join(emp, "empresa_id", "left").select(
        "empresa_id", "codigo", "setor", "porte", "sinistralidade",
        risk_band("sinistralidade", alert, critical).alias("faixa"))


def portfolio_risk_summary(bands: DataFrame, loss_ratio: DataFrame) -> DataFrame:
    """Employers per band and the premium-weighted portfolio loss ratio (one row)."""
    counts = bands.agg(
        F.count(F.lit(1)).alias("empresas"),
        F.count_if(F.col("faixa") == BAND_CRITICAL).alias("criticas"),
        F.count_if(F.col("faixa").isin(BAND_ALERT, BAND_CRITICAL)).alias("alerta_ou_pior"),
        F.count_if(F.col("faixa") == BAND_OK).alias("aceitaveis"),
    )
    ratio = loss_ratio.agg(D.pct(F.sum("sinistros"), F.sum("premio")).alias("sinistralidade_carteira"))
    return attach_totals(counts, ratio)


def loss_ratio_by_segment(loss_ratio: DataFrame, dim_empresa: DataFrame) -> DataFrame:
    """Loss ratio of the portfolio (CARTEIRA), of each sector (SETOR) and of each company size (PORTE).

    ``media`` and ``mediana`` weigh employers alike, ``sinistralidade`` weighs them by premium; ``prejuizo`` is
    claims minus premium over the critical employers. Employers without a sector or size form a value of their own.
    """
    df = (loss_ratio.join(dim_empresa.select("empresa_id", "setor", "porte"), "empresa_id", "left")
          .withColumn("faixa", risk_band())
          .withColumn("d", F.explode(F.array(*[
              F.struct(F.lit(name).alias("dimensao"), value.alias("valor")) for name, value in (
                  ("CARTEIRA", F.lit("TOTAL")), ("SETOR", F.col("setor")), ("PORTE", F.col("porte")))])))
          .select("d.*", F.to_json("d").alias("segmento"), "sinistralidade", "premio", "sinistros", "faixa"))
    critical = F.col("faixa") == BAND_CRITICAL
    per = df.groupBy("segmento", "dimensao", "valor").agg(
        F.count(F.lit(1)).alias("empresas"), F.count_if(F.col("faixa").isin(BAND_ALERT, BAND_CRITICAL)).alias("sinalizadas"),
        F.count_if(critical).alias("criticas"), F.avg("sinistralidade").alias("media"),
        D.pct(F.sum("sinistros"), F.sum("premio")).alias("sinistralidade"),
        F.coalesce(F.sum(F.when(critical, F.col("sinistros") - F.col("premio"))), F.lit(0)).cast(SUM_MONEY).alias("prejuizo"))
    medians = exact_quantiles(df, "sinistralidade", [0.5], group="segmento").select(
        "segmento", F.col("quantile").alias("mediana"))
    return per.join(medians, "segmento", "left").select(
        "dimensao", "valor", "empresas", "sinalizadas", "criticas", "media", "mediana", "sinistralidade", "prejuizo")


def pmpm_trend(model: Mapping[str, DataFrame]) -> DataFrame:
    """Per accounting month: active lives, premium, claims and both per member per month."""
    out = (model["fct_mensal_contrato"].groupBy("ano_mes")
           .agg(F.sum("vidas_ativas").cast("bigint").alias("vidas"),
                F.sum("premio_competencia").cast(SUM_MONEY).alias("premio"),
                F.sum("valor_sinistros_mes").cast(SUM_MONEY).alias("sinistros")))
    return out.select("ano_mes", "vidas", "premio", "sinistros",
                      D.ratio(F.col("premio"), F.col("vidas")).alias("premio_pmpm"),
                      D.ratio(F.col("sinistros"), F.col("vidas")).alias("custo_pmpm")).orderBy("ano_mes")


def earned_vs_annualized_premium(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Months of exposure per contract in the window and the annualised / earned premium factor."""
    rows = _months_in_window(model, ref_date, months)
    per_contract = rows.groupBy("contrato_id").agg(F.count(F.lit(1)).alias("meses"))
    earned = rows.agg(F.sum("premio_competencia").alias("premio_ganho"))
    exposure = per_contract.agg(F.count(F.lit(1)).alias("contratos"), F.avg("meses").alias("meses_medio"))
    median = histogram_quantile(per_contract, "meses", 0.5, name="meses_mediana")
    annual = (model["fct_contratos"].join(shuffled(per_contract.select("contrato_id")), "contrato_id", "left_semi")
              .agg(F.sum("valor_anualizado").alias("premio_anualizado")))
    out = attach_totals(attach_totals(attach_totals(exposure, median), earned), annual)
    return out.select(
        "contratos", "meses_medio", "meses_mediana",
        F.col("premio_ganho").cast(SUM_MONEY).alias("premio_ganho"),
        F.col("premio_anualizado").cast(SUM_MONEY).alias("premio_anualizado"),
        D.ratio(F.col("premio_anualizado"), F.col("premio_ganho")).alias("fator"),
    )


def _claims_with_coverage(model: Mapping[str, DataFrame], lo_key: int, hi_key: int) -> DataFrame:
    """Window claims with their event date and the coverage of their contract (one row per contract id)."""
    claims = claims_between(model, lo_key, hi_key)
    cover = (model["silver_contratos"].groupBy("contrato_id")
             .agg(F.min("vigencia_inicio").alias("inicio"), F.max("vigencia_fim").alias("fim"),
                  F.count(F.lit(1)).alias("__rows")))
    df = claims.join(shuffled(cover), "contrato_id", "left")
    return df.withColumn("data_evento", F.to_date(F.col("sk_data_evento").cast("string"), "yyyyMMdd"))


def claim_allocation(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Split the window's claim cost by how the snapshot treats it; the parts add up to the total.

    ORFAO: no contract; ALOCADO: a covered month inside the window; APOS /
    ANTES: after the coverage's last month / before its first; BORDA: a
    covered month outside the window, a month between two coverages of one
    contract id, or unknown coverage dates. The class
    depends only on (contract, event month), so claims are summed to that
    grain before they meet the contracts.
    """
    lo, hi = periods.trailing_window(ref_date, months)
    k = F.col("sk_data_evento")
    claims = claims_between(model, periods.key(lo), periods.key(hi))
    month = F.to_date((F.floor(k / 100) * 100 + 1).cast("string"), "yyyyMMdd")
    per = (claims.groupBy("contrato_id", month.alias("mes"))
           .agg(F.count(F.lit(1)).alias("qtd"), F.sum("valor_sinistro").alias("custo")))
    cover = (model["silver_contratos"].groupBy("contrato_id")
             .agg(F.min("vigencia_inicio").alias("inicio"), F.max("vigencia_fim").alias("fim"),
                  F.count(F.lit(1)).alias("__rows")))
    covered = coverage_months(model["silver_contratos"]).select("contrato_id", "mes", F.lit(True).alias("coberto")).distinct()
    df = per.join(shuffled(cover), "contrato_id", "left").join(shuffled(covered), ["contrato_id", "mes"], "left")
    labels = periods.trailing_month_labels(ref_date, months)
    em = F.col("mes")
    sm, endm = F.trunc("inicio", "MM"), F.trunc("fim", "MM")
    in_window = D.month_label("mes").isin(*labels)
    classe = (F.when(F.col("contrato_id").isNull() | F.col("__rows").isNull(), F.lit("ORFAO"))
              .when(F.col("inicio").isNull() | F.col("fim").isNull(), F.lit("BORDA"))
              .when(F.col("coberto") & in_window, F.lit("ALOCADO"))
              .when(em > endm, F.lit("APOS"))
              .when(em < sm, F.lit("ANTES"))
              .otherwise(F.lit("BORDA")))
    return (df.groupBy(classe.alias("classe"))
            .agg(F.sum("qtd").cast("bigint").alias("qtd"),
                 F.coalesce(F.sum("custo"), F.lit(0)).cast(SUM_MONEY).alias("custo"))
            .orderBy("classe"))


def employer_day_coverage(contracts: DataFrame, days: DataFrame) -> DataFrame:
    """Number of an employer's contracts in force on each (empresa_id, data_evento) of ``days``."""
    valid = contracts.where(F.col("empresa_id").isNotNull() & F.col("vigencia_inicio").isNotNull()
                            & F.col("vigencia_fim").isNotNull() & (F.col("vigencia_inicio") <= F.col("vigencia_fim")))
    events = F.explode(F.array(
        F.struct(F.col("vigencia_inicio").alias("dia"), F.lit(1).alias("d")),
        F.struct(F.date_add("vigencia_fim", 1).alias("dia"), F.lit(-1).alias("d"))))
    deltas = valid.select("empresa_id", events.alias("e")).select("empresa_id", "e.dia", "e.d")
    wanted = days.where(F.col("empresa_id").isNotNull() & F.col("data_evento").isNotNull()).select(
        "empresa_id", F.col("data_evento").alias("dia")).distinct()
    per_day = (deltas.unionByName(wanted.withColumn("d", F.lit(0)))
               .groupBy("empresa_id", "dia").agg(F.sum("d").alias("d")))
    running = Window.partitionBy("empresa_id").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_day.withColumn("em_vigor", F.sum("d").over(running))
    return (counts.join(shuffled(wanted), ["empresa_id", "dia"], "left_semi")
            .select("empresa_id", F.col("dia").alias("data_evento"), "em_vigor"))


def post_coverage_diagnosis(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Claims dated after their contract's coverage: count, cost, median days late and the share of
    value that another contract of the member's employer covered on the event date, per status
    (and overall, status TODOS)."""
    lo, hi = periods.trailing_window(ref_date, months)
    df = _claims_with_coverage(model, periods.key(lo), periods.key(hi))
    late = df.where(F.col("fim").isNotNull() & (F.trunc("data_evento", "MM") > F.trunc("fim", "MM")))
    status = model["silver_contratos"].groupBy("contrato_id").agg(F.max("status").alias("status"))
    emp = model["dim_empresa"].select("sk_empresa", "empresa_id")
    late = (late.join(shuffled(status), "contrato_id", "left").join(emp, "sk_empresa", "left")
            .withColumn("dias_atraso", F.datediff("data_evento", "fim")))
    # A late claim's own contract ended before the claim's month, so "another contract in force"
    # is any contract of the employer covering the event day. Coverage per (employer, day) comes
    # from +1 / -1 deltas summed per day and a running sum over the employer's distinct days,
    # then an equi-join: no claim x contract pairs, whatever the employer's size.
    covered = employer_day_coverage(model["silver_contratos"], late.select("empresa_id", "data_evento"))
    late = (late.join(shuffled(covered), ["empresa_id", "data_evento"], "left")
            .withColumn("coberto", F.coalesce(F.col("em_vigor") > 0, F.lit(False))))
    late = late.withColumn("status", F.coalesce("status", F.lit("SEM STATUS")))
    both = late.unionByName(late.withColumn("status", F.lit("TODOS")))
    agg = both.groupBy("status").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.coalesce(F.sum("valor_sinistro"), F.lit(0)).cast(SUM_MONEY).alias("custo"),
        D.pct(F.sum(F.when(F.col("coberto"), F.col("valor_sinistro"))), F.sum("valor_sinistro"))
        .alias("pct_valor_outro_contrato"),
    )
    med = histogram_quantile(both, "dias_atraso", 0.5, group="status", name="atraso_mediano_dias")
    return agg.join(med, "status", "left").orderBy("status")


def loss_ratio_by_employer_month(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Loss ratio per employer with claims attributed through the member's employer.

    Premium per (employer, month) from the snapshot and claims per (member's
    employer, event month) meet in a full join, so claims after coverage are kept.
    """
    premium = (_months_in_window(model, ref_date, months)
               .groupBy("sk_empresa", "ano_mes").agg(F.sum("premio_competencia").alias("p")))
    lo, hi = _event_month_bounds(ref_date, months)
    k = F.col("sk_data_evento")
    claims = (claims_between(model, lo, hi)
              .groupBy("sk_empresa", F.format_string("%04d-%02d", (k / 10000).cast("int"),
                                                     ((k / 100).cast("int") % 100)).alias("ano_mes"))
              .agg(F.sum("valor_sinistro").alias("s")))
    both = premium.join(claims, ["sk_empresa", "ano_mes"], "full").where(F.col("sk_empresa").isNotNull())
    per_sk = both.groupBy("sk_empresa").agg(F.sum("p").alias("p"), F.sum("s").alias("s"))
    emp = model["dim_empresa"].select("sk_empresa", "empresa_id")
    out = (per_sk.join(emp, "sk_empresa").where(F.col("empresa_id").isNotNull())
           .groupBy("empresa_id")
           .agg(F.coalesce(F.sum("p"), F.lit(0)).cast(SUM_MONEY).alias("premio"),
                F.coalesce(F.sum("s"), F.lit(0)).cast(SUM_MONEY).alias("sinistros")))
    return (out.withColumn("sinistralidade", D.pct(F.col("sinistros"), F.col("premio")))
            .orderBy(F.desc_nulls_last("sinistralidade"), "empresa_id"))


def claims_without_exposure(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Employers (member's employer) with claims in the window's months but no covered month."""
    lo, hi = _event_month_bounds(ref_date, months)
    claims = claims_between(model, lo, hi).where(F.col("sk_empresa").isNotNull())
    exposed = (_months_in_window(model, ref_date, months).where(F.col("sk_empresa").isNotNull())
               .select("sk_empresa").distinct())
    # claims are summed per employer first, so the anti-join meets one row per employer
    per_employer = claims.groupBy("sk_empresa").agg(F.count(F.lit(1)).alias("qtd"),
                                                    F.sum("valor_sinistro").alias("custo"))
    orphan = per_employer.join(exposed, "sk_empresa", "left_anti")
    emp = model["dim_empresa"].select("sk_empresa", "empresa_id")
    return (orphan.join(emp, "sk_empresa").groupBy("empresa_id")
            .agg(F.sum("qtd").cast("bigint").alias("qtd"),
                 F.coalesce(F.sum("custo"), F.lit(0)).cast(SUM_MONEY).alias("custo"))
            .orderBy(F.desc("custo"), "empresa_id"))


def technical_loss_ranking(bands: DataFrame, loss_ratio: DataFrame, watch_from: float = 60.0,
                           alert: float = ALERT) -> DataFrame:
    """Employers ranked by technical result (claims - premium), with the number of alert-or-worse
    employers in their sector and size, and a watch flag for ratios just under the alert line."""
    df = bands.join(loss_ratio.select("empresa_id", "premio", "sinistros"), "empresa_id", "left")
    df = df.withColumn("resultado_tecnico",
                       (F.coalesce(F.col("sinistros"), F.lit(0)) - F.coalesce(F.col("premio"), F.lit(0)))
                       .cast(SUM_MONEY))
    flagged = F.col("faixa").isin(BAND_ALERT, BAND_CRITICAL)
    by_sector = df.groupBy("setor").agg(F.count_if(flagged).alias("sinalizadas_setor"))
    by_size = df.groupBy("porte").agg(F.count_if(flagged).alias("sinalizadas_porte"))
    ranked = number_rows(df, [F.desc("resultado_tecnico"), F.asc("empresa_id")], "posicao")
    out = (ranked.join(by_sector, ranked["setor"].eqNullSafe(by_sector["setor"]), "left").drop(by_sector["setor"])
           .join(by_size, ranked["porte"].eqNullSafe(by_size["porte"]), "left").drop(by_size["porte"]))
    watch = (F.col("sinistralidade") >= watch_from) & (F.col("sinistralidade") < alert)
    return out.select("posicao", "empresa_id", "codigo", "setor", "porte", "premio", "sinistros",
                      "resultado_tecnico", "sinistralidade", "faixa", F.coalesce(watch, F.lit(False)).alias("em_observacao"),
                      "sinalizadas_setor", "sinalizadas_porte").orderBy("posicao")


# Reference SQL (DuckDB) over the warehouse CTEs; {ref} is the reference date.
EMPLOYER_LOSS_RATIO_SQL = """
SELECT e.empresa_id, e.empresa_nome, CAST(sum(f.premio_competencia) AS DECIMAL(28,2)) AS premio,
       CAST(sum(f.valor_sinistros_mes) AS DECIMAL(28,2)) AS sinistros,
       CASE WHEN sum(f.premio_competencia) <> 0
            THEN CAST(sum(f.valor_sinistros_mes) AS DOUBLE) * 100 / CAST(sum(f.premio_competencia) AS DOUBLE) END
       AS sinistralidade
FROM fct_mensal_contrato f JOIN dim_empresa e ON f.sk_empresa = e.sk_empresa
WHERE f.sk_mes_competencia > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
  AND f.sk_mes_competencia <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER)
GROUP BY e.empresa_id, e.empresa_nome
"""

LOSS_RATIO_RISK_BANDS_SQL = """
SELECT r.empresa_id, nullif(regexp_extract(e.empresa_nome, 'EMPRESA\\s+(\\w+)\\s+LTDA', 1), '') AS codigo,
       e.setor, e.porte, r.sinistralidade,
       CASE WHEN r.sinistralidade >= 100 THEN 'CRITICO' WHEN r.sinistralidade >= 70 THEN 'ALERTA' ELSE 'ACEITAVEL' END AS faixa
FROM employer_loss_ratio r LEFT JOIN dim_empresa e ON r.empresa_id = e.empresa_id
"""

PORTFOLIO_RISK_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM loss_ratio_risk_bands) AS empresas,
       (SELECT count(*) FROM loss_ratio_risk_bands WHERE faixa = 'CRITICO') AS criticas,
       (SELECT count(*) FROM loss_ratio_risk_bands WHERE faixa IN ('ALERTA', 'CRITICO')) AS alerta_ou_pior,
       (SELECT count(*) FROM loss_ratio_risk_bands WHERE faixa = 'ACEITAVEL') AS aceitaveis,
       (SELECT CAST(sum(sinistros) AS DOUBLE) * 100 / CAST(sum(premio) AS DOUBLE) FROM employer_loss_ratio)
       AS sinistralidade_carteira
"""

PMPM_TREND_SQL = """
SELECT ano_mes, CAST(sum(vidas_ativas) AS BIGINT) AS vidas, CAST(sum(premio_competencia) AS DECIMAL(28,2)) AS premio,
       CAST(sum(valor_sinistros_mes) AS DECIMAL(28,2)) AS sinistros,
       CASE WHEN sum(vidas_ativas) <> 0 THEN CAST(sum(premio_competencia) AS DOUBLE) / sum(vidas_ativas) END AS premio_pmpm,
       CASE WHEN sum(vidas_ativas) <> 0 THEN CAST(sum(valor_sinistros_mes) AS DOUBLE) / sum(vidas_ativas) END AS custo_pmpm
FROM fct_mensal_contrato GROUP BY ano_mes
"""

LOSS_RATIO_BY_EMPLOYER_MONTH_SQL = """
WITH p AS (SELECT sk_empresa, ano_mes, sum(premio_competencia) AS p FROM fct_mensal_contrato
           WHERE sk_mes_competencia > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
             AND sk_mes_competencia <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER)
           GROUP BY 1, 2),
     s AS (SELECT sk_empresa, substr(CAST(sk_data_evento AS VARCHAR), 1, 4) || '-' || substr(CAST(sk_data_evento AS VARCHAR), 5, 2)
                  AS ano_mes, sum(valor_sinistro) AS s
           FROM fct_utilizacao
           WHERE strftime(CAST(strptime(CAST(sk_data_evento AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') IN
                 (SELECT DISTINCT ano_mes FROM fct_mensal_contrato
                  WHERE sk_mes_competencia > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
                    AND sk_mes_competencia <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER))
           GROUP BY 1, 2),
     j AS (SELECT coalesce(p.sk_empresa, s.sk_empresa) AS sk_empresa, p.p, s.s FROM p FULL JOIN s
           ON p.sk_empresa = s.sk_empresa AND p.ano_mes = s.ano_mes)
SELECT e.empresa_id, CAST(coalesce(sum(j.p), 0) AS DECIMAL(28,2)) AS premio, CAST(coalesce(sum(j.s), 0) AS DECIMAL(28,2)) AS sinistros,
       CASE WHEN coalesce(sum(j.p), 0) <> 0 THEN CAST(coalesce(sum(j.s), 0) AS DOUBLE) * 100 / CAST(sum(j.p) AS DOUBLE) END
       AS sinistralidade
FROM j JOIN dim_empresa e ON j.sk_empresa = e.sk_empresa
WHERE j.sk_empresa IS NOT NULL AND e.empresa_id IS NOT NULL
GROUP BY e.empresa_id
"""

CLAIM_ALLOCATION_SQL = """
WITH c AS (SELECT contrato_id, min(vigencia_inicio) AS inicio, max(vigencia_fim) AS fim FROM silver_contratos GROUP BY 1),
     u AS (SELECT f.*, CAST(strptime(CAST(f.sk_data_evento AS VARCHAR), '%Y%m%d') AS DATE) AS d, c.inicio, c.fim,
                  c.contrato_id AS cid
           FROM fct_utilizacao f LEFT JOIN c ON f.contrato_id = c.contrato_id
           WHERE f.sk_data_evento >= CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
             AND f.sk_data_evento <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER))
SELECT CASE WHEN contrato_id IS NULL OR cid IS NULL THEN 'ORFAO'
            WHEN inicio IS NULL OR fim IS NULL THEN 'BORDA'
            WHEN date_trunc('month', d) BETWEEN date_trunc('month', inicio) AND date_trunc('month', fim)
                 AND date_trunc('month', d) > DATE '{ref}' - INTERVAL 12 MONTH THEN 'ALOCADO'
            WHEN date_trunc('month', d) > date_trunc('month', fim) THEN 'APOS'
            WHEN date_trunc('month', d) < date_trunc('month', inicio) THEN 'ANTES'
            ELSE 'BORDA' END AS classe,
       count(*) AS qtd, CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS custo
FROM u GROUP BY 1
"""

CLAIMS_WITHOUT_EXPOSURE_SQL = """
WITH w AS (SELECT * FROM fct_utilizacao
           WHERE sk_empresa IS NOT NULL
             AND strftime(CAST(strptime(CAST(sk_data_evento AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') IN
                 (SELECT DISTINCT strftime(d, '%Y-%m') FROM (SELECT unnest(generate_series(
                     date_trunc('month', DATE '{ref}' - INTERVAL 11 MONTH), DATE '{ref}', INTERVAL 1 MONTH)) AS d))),
     x AS (SELECT DISTINCT sk_empresa FROM fct_mensal_contrato
           WHERE sk_mes_competencia > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
             AND sk_mes_competencia <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER) AND sk_empresa IS NOT NULL)
SELECT e.empresa_id, count(*) AS qtd, CAST(coalesce(sum(w.valor_sinistro), 0) AS DECIMAL(28,2)) AS custo
FROM w JOIN dim_empresa e ON w.sk_empresa = e.sk_empresa
WHERE w.sk_empresa NOT IN (SELECT sk_empresa FROM x)
GROUP BY e.empresa_id
"""

EARNED_VS_ANNUALIZED_PREMIUM_SQL = """
WITH r AS (SELECT * FROM fct_mensal_contrato
           WHERE sk_mes_competencia > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
             AND sk_mes_competencia <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER)),
     pc AS (SELECT contrato_id, count(*) AS meses FROM r GROUP BY 1)
SELECT (SELECT count(*) FROM pc) AS contratos, (SELECT avg(meses) FROM pc) AS meses_medio,
       (SELECT quantile_cont(meses, 0.5) FROM pc) AS meses_mediana,
       (SELECT CAST(sum(premio_competencia) AS DECIMAL(28,2)) FROM r) AS premio_ganho,
       (SELECT CAST(sum(valor_anualizado) AS DECIMAL(28,2)) FROM fct_contratos WHERE contrato_id IN (SELECT contrato_id FROM pc))
       AS premio_anualizado,
       (SELECT CAST(sum(valor_anualizado) AS DOUBLE) FROM fct_contratos WHERE contrato_id IN (SELECT contrato_id FROM pc))
       / (SELECT CAST(sum(premio_competencia) AS DOUBLE) FROM r) AS fator
"""

TECHNICAL_LOSS_RANKING_SQL = """
WITH t AS (SELECT b.*, l.premio, l.sinistros,
                  CAST(coalesce(l.sinistros, 0) - coalesce(l.premio, 0) AS DECIMAL(28,2)) AS resultado_tecnico
           FROM loss_ratio_risk_bands b LEFT JOIN employer_loss_ratio l ON b.empresa_id = l.empresa_id),
     s AS (SELECT setor, count(*) FILTER (WHERE faixa IN ('ALERTA', 'CRITICO')) AS n FROM t GROUP BY setor),
     p AS (SELECT porte, count(*) FILTER (WHERE faixa IN ('ALERTA', 'CRITICO')) AS n FROM t GROUP BY porte)
SELECT row_number() OVER (ORDER BY t.resultado_tecnico DESC, t.empresa_id) AS posicao, t.empresa_id, t.codigo,
       t.setor, t.porte, t.premio, t.sinistros, t.resultado_tecnico, t.sinistralidade, t.faixa,
       coalesce(t.sinistralidade >= 60 AND t.sinistralidade < 70, false) AS em_observacao,
       s.n AS sinalizadas_setor, p.n AS sinalizadas_porte
FROM t LEFT JOIN s ON t.setor IS NOT DISTINCT FROM s.setor LEFT JOIN p ON t.porte IS NOT DISTINCT FROM p.porte
"""

POST_COVERAGE_DIAGNOSIS_SQL = """
WITH c AS (SELECT contrato_id, min(vigencia_inicio) AS inicio, max(vigencia_fim) AS fim FROM silver_contratos GROUP BY 1),
     st AS (SELECT contrato_id, max(status) AS status FROM silver_contratos GROUP BY 1),
     u AS (SELECT f.*, CAST(strptime(CAST(f.sk_data_evento AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fct_utilizacao f
           WHERE f.sk_data_evento >= CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
             AND f.sk_data_evento <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER)),
     late AS (SELECT u.valor_sinistro, u.d, coalesce(st.status, 'SEM STATUS') AS status, e.empresa_id,
                     datediff('day', c.fim, u.d) AS dias
              FROM u JOIN c ON u.contrato_id = c.contrato_id
              LEFT JOIN st ON u.contrato_id = st.contrato_id
              LEFT JOIN dim_empresa e ON u.sk_empresa = e.sk_empresa
              WHERE c.fim IS NOT NULL AND date_trunc('month', u.d) > date_trunc('month', c.fim)),
     cov AS (SELECT late.*, EXISTS (SELECT 1 FROM silver_contratos k
                                    WHERE k.empresa_id = late.empresa_id AND k.vigencia_inicio <= late.d
                                      AND k.vigencia_fim >= late.d AND k.vigencia_inicio <= k.vigencia_fim) AS coberto
             FROM late),
     todos AS (SELECT status, valor_sinistro, coberto, dias FROM cov
               UNION ALL SELECT 'TODOS', valor_sinistro, coberto, dias FROM cov)
SELECT status, count(*) AS qtd, CAST(coalesce(sum(valor_sinistro), 0) AS DECIMAL(28,2)) AS custo,
       CAST(sum(valor_sinistro) FILTER (WHERE coberto) AS DOUBLE) * 100 / CAST(sum(valor_sinistro) AS DOUBLE)
       AS pct_valor_outro_contrato,
       quantile_cont(dias, 0.5) AS atraso_mediano_dias
FROM todos GROUP BY status
"""

LOSS_RATIO_BY_SEGMENT_SQL = """
WITH e AS (SELECT l.*, b.setor, b.porte, b.faixa
           FROM employer_loss_ratio l JOIN loss_ratio_risk_bands b ON l.empresa_id = b.empresa_id),
     t AS (SELECT 'CARTEIRA' AS dimensao, 'TOTAL' AS valor, * FROM e UNION ALL SELECT 'SETOR', setor, * FROM e
           UNION ALL SELECT 'PORTE', porte, * FROM e)
SELECT dimensao, valor, count(*) AS empresas, count(*) FILTER (WHERE faixa IN ('ALERTA', 'CRITICO')) AS sinalizadas,
       count(*) FILTER (WHERE faixa = 'CRITICO') AS criticas, avg(sinistralidade) AS media,
       quantile_cont(sinistralidade, 0.5) AS mediana,
       CAST(sum(sinistros) AS DOUBLE) * 100 / nullif(CAST(sum(premio) AS DOUBLE), 0) AS sinistralidade,
       CAST(coalesce(sum(sinistros - premio) FILTER (WHERE faixa = 'CRITICO'), 0) AS DECIMAL(28,2)) AS prejuizo
FROM t GROUP BY 1, 2
"""
