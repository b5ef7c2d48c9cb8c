"""Commercial queries: plan sales, employer premium, contracts in force, brokers, renewals.

Date windows are literal yyyyMMdd key ranges on the facts, so they reach the
Parquet scan as pushed filters; dimensions are attached after the filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.operators.aggregates import attach_totals, pearson
from carteira.operators.ordering import average_ranks, exact_quantiles
from carteira.plans import periods

SUM_MONEY = "decimal(28,2)"


def _sales_in_window(model: Mapping[str, DataFrame], ref_date: str, months: int) -> DataFrame:
    lo, hi = periods.trailing_window(ref_date, months)
    fc = model["fct_contratos"]
    return fc.where((F.col("sk_data_venda") > periods.key(lo)) & (F.col("sk_data_venda") <= periods.key(hi)))


def plan_sales(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Distinct contracts sold and lives per (plan name, insurer, segmentation) in the trailing window."""
    sold = _sales_in_window(model, ref_date, months)
    plans = model["dim_plano"].select("sk_plano", "plano_nome", "operadora_nome", "segmentacao")
    out = (sold.join(plans, "sk_plano")
           .groupBy("plano_nome", "operadora_nome", "segmentacao")
           .agg(F.countDistinct("contrato_id").alias("vendas"), F.sum("num_vidas").cast("bigint").alias("vidas")))
    return out.orderBy(F.desc("vendas"), "plano_nome", "operadora_nome", "segmentacao")


def top_plans(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers (ties by name, insurer, segmentation), flagging ties for the maximum."""
    order = [F.desc("vendas"), F.asc_nulls_last("plano_nome"), F.asc_nulls_last("operadora_nome"),
             F.asc_nulls_last("segmentacao")]
    top = sales.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # over at most n rows
    return top.select(
        F.row_number().over(w).cast("int").alias("posicao"),
        "plano_nome", "operadora_nome", "segmentacao", "vendas",
        (F.col("vendas") == F.max("vendas").over(Window.partitionBy())).alias("empate_maximo"),
    )


def employer_premium(model: Mapping[str, DataFrame], ref_date: str, months: int = 12) -> DataFrame:
    """Monthly premium sold per (employer name, sector, size) in the trailing window, NULLs last."""
    sold = _sales_in_window(model, ref_date, months)
    emp = model["dim_empresa"].select("sk_empresa", "empresa_nome", "setor", "porte")
    out = (sold.join(emp, "sk_empresa")
           .groupBy("empresa_nome", "setor", "porte")
           .agg(F.sum("valor_mensal").cast(SUM_MONEY).alias("premio_mensal"),
                F.count(F.lit(1)).alias("contratos")))
    return out.orderBy(F.desc_nulls_last("premio_mensal"), "empresa_nome", "setor", "porte")


def top_account_share(premium: DataFrame, ks: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Share of the premium held by the k largest employers, one row per (k, position)."""
    valid = premium.where(F.col("premio_mensal").isNotNull())
    total = valid.agg(F.sum("premio_mensal").alias("__total"))
    order = [F.desc("premio_mensal"), F.asc_nulls_last("empresa_nome")]
    top = valid.orderBy(*order).limit(max(ks))
    top = top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks]))).where(F.col("posicao") <= F.col("k"))
    out = attach_totals(top, total)
    return out.select(
        F.col("k").cast("int").alias("k"), "posicao", "empresa_nome",
        D.short_code("empresa_nome").alias("codigo"), "premio_mensal",
        D.pct(F.col("premio_mensal"), F.col("__total")).alias("participacao"),
    ).orderBy("k", "posicao")


def _contracts_with_broker(model: Mapping[str, DataFrame], where) -> DataFrame:
    fc = model["fct_contratos"].where(where)
    cal = model["dim_data"].select("sk_data", "data")  # fixed calendar range: a bounded broadcast
    start = F.broadcast(cal.select(F.col("sk_data").alias("sk_vigencia_inicio"), F.col("data").alias("vigencia_inicio")))
    end = F.broadcast(cal.select(F.col("sk_data").alias("sk_vigencia_fim"), F.col("data").alias("vigencia_fim")))
    brokers = model["dim_corretor"].select("sk_corretor", "corretor_id", "corretor_nome", "senioridade",
                                           "regiao", "meses_de_casa")
    df = fc.join(start, "sk_vigencia_inicio").join(end, "sk_vigencia_fim").join(brokers, "sk_corretor")
    return df.select(
        "contrato_id", "status", "num_vidas", "valor_mensal",
        (F.col("valor_mensal") * 3).try_cast("decimal(18,2)").alias("valor_trimestral"),
        "vigencia_inicio", "vigencia_fim", "corretor_id", "corretor_nome", "senioridade", "regiao",
        "meses_de_casa",
    )


def contracts_in_force(model: Mapping[str, DataFrame], start: str = "2025-04-01",
                       end: str = "2025-06-30") -> DataFrame:
    """Contracts whose coverage overlaps [start, end], any status, with broker attributes."""
    s = periods.key(dt.date.fromisoformat(start))
    e = periods.key(dt.date.fromisoformat(end))
    return _contracts_with_broker(model, (F.col("sk_vigencia_inicio") <= e) & (F.col("sk_vigencia_fim") >= s))


def expiring_contracts(model: Mapping[str, DataFrame], ref_date: str, days: int = 30,
                       direction: str = "past") -> DataFrame:
    """Contracts whose coverage ends in the ``days`` up to ``ref_date`` (or, with "next", after it)."""
    ref = dt.date.fromisoformat(ref_date)
    if direction == "past":
        lo, hi = ref - dt.timedelta(days=days - 1), ref
    elif direction == "next":
        lo, hi = ref + dt.timedelta(days=1), ref + dt.timedelta(days=days)
    else:
        raise ValueError("direction must be 'past' or 'next'")
    k = F.col("sk_vigencia_fim")
    return _contracts_with_broker(model, (k >= periods.key(lo)) & (k <= periods.key(hi)))


def broker_renewal_rate(contracts: DataFrame, brokers: DataFrame, ref_date: str, months: int = 12) -> DataFrame:
    """Per broker: contracts that ended in the ``months`` up to ``ref_date``, and how many were renewed or cancelled.

    A contract sent in several rows counts once, as renewed if any of them says so.
    """
    ref = F.lit(ref_date).cast("date")
    ended = contracts.where((F.col("vigencia_fim") > F.add_months(ref, -months)) & (F.col("vigencia_fim") <= ref)
                            & F.col("corretor_id").isNotNull())
    per_contract = ended.groupBy("corretor_id", "contrato_id").agg(
        F.count_if(F.col("status") == D.STATUS_RENEWED).alias("__r"),
        F.count_if(F.col("status") == D.STATUS_CANCELLED).alias("__c"))
    per = per_contract.groupBy("corretor_id").agg(
        F.count(F.lit(1)).alias("vencidos"), F.count_if(F.col("__r") > 0).alias("renovados"),
        F.count_if((F.col("__r") == 0) & (F.col("__c") > 0)).alias("cancelados"))
    names = brokers.groupBy("corretor_id").agg(F.min("corretor_nome").alias("corretor_nome"))
    return per.join(names, "corretor_id").select(
        "corretor_id", "corretor_nome", "vencidos", "renovados", "cancelados",
        D.pct(F.col("renovados"), F.col("vencidos")).alias("taxa_renovacao"))


def broker_totals(in_force: DataFrame) -> DataFrame:
    """Per broker: premium (NULL as 0), contract rows, lives and cancelled contracts."""
    return (in_force.where(F.col("corretor_id").isNotNull())
            .groupBy("corretor_id", "corretor_nome", "senioridade", "meses_de_casa")
            .agg(F.coalesce(F.sum("valor_mensal"), F.lit(0)).cast(SUM_MONEY).alias("premio"),
                 F.count(F.lit(1)).alias("contratos"),
                 F.coalesce(F.sum("num_vidas"), F.lit(0)).cast("bigint").alias("vidas"),
                 F.count_if(F.col("status") == D.STATUS_CANCELLED).alias("cancelados")))


def broker_performance_index(totals: DataFrame) -> DataFrame:
    """0-100 index: mean of the average-rank percentiles of premium, contracts and lives per year.

    Brokers with no positive tenure get NULL rates and are not ranked. The
    three rates are stacked and ranked in one pass grouped by rate.
    """
    names = ("premio_ano", "contratos_ano", "vidas_ano")
    years = F.col("meses_de_casa") / 12.0
    rates = totals.select(
        "corretor_id",
        *[F.when(years > 0, F.col(c).cast("double") / years).alias(f"{c}_ano")
          for c in ("premio", "contratos", "vidas")],
    )
    stacked = rates.select("corretor_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("taxa"), F.col(n).alias("valor")) for n in names])).alias("s")
    ).select("corretor_id", "s.taxa", "s.valor")
    ranked = average_ranks(stacked, "valor", "rank", group="taxa")
    counts = stacked.groupBy("taxa").agg(F.count("valor").alias("n"))
    pct = ranked.join(F.broadcast(counts), "taxa").withColumn("pct", F.col("rank") / F.col("n"))
    wide = pct.groupBy("corretor_id").agg(*[F.max(F.when(F.col("taxa") == n, F.col("pct"))).alias(f"__p_{n}")
                                            for n in names])
    out = rates.join(wide, "corretor_id", "left")
    mean = sum(F.col(f"__p_{n}") for n in names) / 3.0 * 100.0
    return out.select("corretor_id", *names, F.when(
        F.col("premio_ano").isNotNull() & F.col("contratos_ano").isNotNull() & F.col("vidas_ano").isNotNull(),
        mean).alias("indice"))


def value_at_risk(expiring: DataFrame) -> DataFrame:
    """Premium and lives among expiring contracts, split into cancelled and renewed (NULL as 0)."""
    v = F.coalesce(F.col("valor_mensal"), F.lit(0))
    agg = expiring.agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.coalesce(F.col("num_vidas"), F.lit(0))), F.lit(0)).cast("bigint").alias("vidas_total"),
        F.coalesce(F.sum(F.when(F.col("status") == D.STATUS_CANCELLED, v)), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(F.col("status") == D.STATUS_RENEWED, v)), F.lit(0)).alias("r"),
    )
    return agg.select(
        F.col("t").cast(SUM_MONEY).alias("premio_total"), "vidas_total",
        F.col("c").cast(SUM_MONEY).alias("premio_cancelado"),
        F.col("r").cast(SUM_MONEY).alias("premio_renovado"),
        D.pct(F.col("c"), F.col("t")).alias("pct_cancelado"),
        (F.col("t") * 3).cast(SUM_MONEY).alias("premio_trimestral"),
    )


def sales_share(sales: DataFrame, by: str = "operadora_nome") -> DataFrame:
    """Sales share per insurer or segmentation with the spread of sales per plan row."""
    total = sales.agg(F.sum("vendas").alias("__all"))
    per = (sales.groupBy(F.col(by).alias("valor"))
           .agg(F.sum("vendas").cast("bigint").alias("vendas"), F.count(F.lit(1)).alias("planos"),
                F.avg("vendas").alias("media"), F.count_if(F.col("vendas") == 1).alias("planos_uma_venda")))
    med = exact_quantiles(sales.withColumn("valor", F.col(by)), "vendas", [0.5], group="valor")
    out = attach_totals(per.join(med.select("valor", F.col("quantile").alias("mediana")),
                                 per["valor"].eqNullSafe(med["valor"]), "left").drop(med["valor"]), total)
    return out.select("valor", "vendas", D.pct(F.col("vendas"), F.col("__all")).alias("pct"), "planos",
                      "media", "mediana", "planos_uma_venda").orderBy(F.desc("vendas"), "valor")


def premium_by_segment(premium: DataFrame, by: str = "porte") -> DataFrame:
    """Trailing-year premium per company size or sector: employers, total, share, mean and median."""
    valid = premium.where(F.col("premio_mensal").isNotNull()).withColumn("valor", F.col(by))
    total = valid.agg(F.sum("premio_mensal").alias("__all"))
    per = valid.groupBy("valor").agg(F.count(F.lit(1)).alias("empresas"),
                                     F.sum("premio_mensal").cast(SUM_MONEY).alias("premio"),
                                     F.avg(F.col("premio_mensal").cast("double")).alias("media"))
    med = exact_quantiles(valid, "premio_mensal", [0.5], group="valor")
    out = attach_totals(per.join(med.select("valor", F.col("quantile").alias("mediana")),
                                 per["valor"].eqNullSafe(med["valor"]), "left").drop(med["valor"]), total)
    return out.select("valor", "empresas", "premio", D.pct(F.col("premio"), F.col("__all")).alias("pct"),
                      "media", "mediana").orderBy(F.desc("premio"))


def broker_index_diagnostics(index: DataFrame, totals: DataFrame) -> DataFrame:
    """Per seniority (and overall, seniority NULL): brokers, mean index and tenure, cancellation
    rate, and the Pearson correlation of tenure with raw and annualised premium."""
    df = totals.join(index.select("corretor_id", "premio_ano", "indice"), "corretor_id", "left")
    aggs = [
        F.count(F.lit(1)).alias("corretores"),
        F.avg("indice").alias("indice_medio"),
        F.avg("meses_de_casa").alias("meses_medio"),
        D.pct(F.sum("cancelados"), F.sum("contratos")).alias("taxa_cancelamento"),
        pearson("meses_de_casa", "premio").alias("corr_meses_premio"),
        pearson("meses_de_casa", "premio_ano").alias("corr_meses_premio_ano"),
    ]
    by_level = df.groupBy("senioridade").agg(*aggs)
    overall = df.agg(*aggs).select(F.lit("TODOS").alias("senioridade"), "*")
    return by_level.unionByName(overall).orderBy("senioridade")


# Reference SQL (DuckDB) over the warehouse CTEs; {ref} is the reference date.
_SOLD_IN_WINDOW = """sk_data_venda > CAST(strftime(DATE '{ref}' - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER)
  AND sk_data_venda <= CAST(strftime(DATE '{ref}', '%Y%m%d') AS INTEGER)"""

PLAN_SALES_SQL = f"""
SELECT p.plano_nome, p.operadora_nome, p.segmentacao, count(DISTINCT f.contrato_id) AS vendas,
       CAST(sum(f.num_vidas) AS BIGINT) AS vidas
FROM fct_contratos f JOIN dim_plano p ON f.sk_plano = p.sk_plano
WHERE {_SOLD_IN_WINDOW}
GROUP BY 1, 2, 3
"""

TOP_PLANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY vendas DESC, plano_nome NULLS LAST, operadora_nome NULLS LAST,
                                segmentacao NULLS LAST) AS INTEGER) AS posicao,
       plano_nome, operadora_nome, segmentacao, vendas, vendas = max(vendas) OVER () AS empate_maximo
FROM plan_sales
ORDER BY posicao LIMIT 10
"""

EMPLOYER_PREMIUM_SQL = f"""
SELECT e.empresa_nome, e.setor, e.porte, CAST(sum(f.valor_mensal) AS DECIMAL(28,2)) AS premio_mensal, count(*) AS contratos
FROM fct_contratos f JOIN dim_empresa e ON f.sk_empresa = e.sk_empresa
WHERE {_SOLD_IN_WINDOW}
GROUP BY 1, 2, 3
"""

TOP_ACCOUNT_SHARE_SQL = """
WITH v AS (SELECT * FROM employer_premium WHERE premio_mensal IS NOT NULL),
     r AS (SELECT *, row_number() OVER (ORDER BY premio_mensal DESC, empresa_nome NULLS LAST) AS posicao FROM v)
SELECT CAST(k AS INTEGER) AS k, CAST(posicao AS INTEGER) AS posicao, empresa_nome,
       nullif(regexp_extract(empresa_nome, 'EMPRESA\\s+(\\w+)\\s+LTDA', 1), '') AS codigo, premio_mensal,
       CAST(premio_mensal AS DOUBLE) * 100 / (SELECT CAST(sum(premio_mensal) AS DOUBLE) FROM v) AS participacao
FROM r, (VALUES (5), (10)) AS t(k) WHERE posicao <= k
"""

_CONTRACTS_WITH_BROKER = """
SELECT f.contrato_id, f.status, f.num_vidas, f.valor_mensal, CAST(f.valor_mensal * 3 AS DECIMAL(18,2)) AS valor_trimestral,
       di.data AS vigencia_inicio, df.data AS vigencia_fim, k.corretor_id, k.corretor_nome, k.senioridade, k.regiao,
       k.meses_de_casa
FROM fct_contratos f
JOIN dim_data di ON f.sk_vigencia_inicio = di.sk_data
JOIN dim_data df ON f.sk_vigencia_fim = df.sk_data
JOIN dim_corretor k ON f.sk_corretor = k.sk_corretor
"""

CONTRACTS_IN_FORCE_SQL = _CONTRACTS_WITH_BROKER + """
WHERE di.data <= DATE '2025-06-30' AND df.data >= DATE '2025-04-01'
"""

EXPIRING_CONTRACTS_SQL = _CONTRACTS_WITH_BROKER + """
WHERE df.data BETWEEN DATE '{ref}' - INTERVAL 29 DAY AND DATE '{ref}'
"""

BROKER_TOTALS_SQL = """
SELECT corretor_id, corretor_nome, senioridade, meses_de_casa,
       CAST(coalesce(sum(valor_mensal), 0) AS DECIMAL(28,2)) AS premio, count(*) AS contratos,
       CAST(coalesce(sum(num_vidas), 0) AS BIGINT) AS vidas, count(*) FILTER (WHERE status = 'CANCELADO') AS cancelados
FROM contracts_in_force WHERE corretor_id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

BROKER_PERFORMANCE_INDEX_SQL = """
WITH r AS (SELECT corretor_id,
                  CASE WHEN meses_de_casa > 0 THEN CAST(premio AS DOUBLE) / (meses_de_casa / 12.0) END AS premio_ano,
                  CASE WHEN meses_de_casa > 0 THEN contratos / (meses_de_casa / 12.0) END AS contratos_ano,
                  CASE WHEN meses_de_casa > 0 THEN vidas / (meses_de_casa / 12.0) END AS vidas_ano
           FROM broker_totals),
     k AS (SELECT *,
             (rank() OVER (ORDER BY premio_ano) + (count(*) OVER (PARTITION BY premio_ano) - 1) / 2.0)
               / count(premio_ano) OVER () AS p1,
             (rank() OVER (ORDER BY contratos_ano) + (count(*) OVER (PARTITION BY contratos_ano) - 1) / 2.0)
               / count(contratos_ano) OVER () AS p2,
             (rank() OVER (ORDER BY vidas_ano) + (count(*) OVER (PARTITION BY vidas_ano) - 1) / 2.0)
               / count(vidas_ano) OVER () AS p3
           FROM r)
SELECT corretor_id, premio_ano, contratos_ano, vidas_ano,
       CASE WHEN premio_ano IS NOT NULL AND contratos_ano IS NOT NULL AND vidas_ano IS NOT NULL
            THEN (p1 + p2 + p3) / 3 * 100 END AS indice
FROM k
"""

VALUE_AT_RISK_SQL = """
SELECT CAST(coalesce(sum(coalesce(valor_mensal, 0)), 0) AS DECIMAL(28,2)) AS premio_total,
       CAST(coalesce(sum(coalesce(num_vidas, 0)), 0) AS BIGINT) AS vidas_total,
       CAST(coalesce(sum(coalesce(valor_mensal, 0)) FILTER (WHERE status = 'CANCELADO'), 0) AS DECIMAL(28,2)) AS premio_cancelado,
       CAST(coalesce(sum(coalesce(valor_mensal, 0)) FILTER (WHERE status = 'RENOVADO'), 0) AS DECIMAL(28,2)) AS premio_renovado,
       CASE WHEN coalesce(sum(valor_mensal), 0) <> 0 THEN
            CAST(coalesce(sum(coalesce(valor_mensal, 0)) FILTER (WHERE status = 'CANCELADO'), 0) AS DOUBLE) * 100
            / CAST(sum(coalesce(valor_mensal, 0)) AS DOUBLE) END AS pct_cancelado,
       CAST(coalesce(sum(coalesce(valor_mensal, 0)), 0) * 3 AS DECIMAL(28,2)) AS premio_trimestral
FROM expiring_contracts
"""

SALES_SHARE_SQL = """
SELECT operadora_nome AS valor, CAST(sum(vendas) AS BIGINT) AS vendas,
       sum(vendas) * 100.0 / (SELECT sum(vendas) FROM plan_sales) AS pct, count(*) AS planos,
       avg(vendas) AS media, quantile_cont(vendas, 0.5) AS mediana, count(*) FILTER (WHERE vendas = 1) AS planos_uma_venda
FROM plan_sales GROUP BY 1
"""

PREMIUM_BY_SEGMENT_SQL = """
WITH v AS (SELECT * FROM employer_premium WHERE premio_mensal IS NOT NULL)
SELECT porte AS valor, count(*) AS empresas, CAST(sum(premio_mensal) AS DECIMAL(28,2)) AS premio,
       CAST(sum(premio_mensal) AS DOUBLE) * 100 / (SELECT CAST(sum(premio_mensal) AS DOUBLE) FROM v) AS pct,
       avg(CAST(premio_mensal AS DOUBLE)) AS media, quantile_cont(CAST(premio_mensal AS DOUBLE), 0.5) AS mediana
FROM v GROUP BY 1
"""

UPCOMING_RENEWALS_SQL = _CONTRACTS_WITH_BROKER + """
WHERE df.data > DATE '{ref}' AND df.data <= DATE '{ref}' + INTERVAL 30 DAY
"""

SALES_SHARE_BY_SEGMENTATION_SQL = SALES_SHARE_SQL.replace("SELECT operadora_nome AS valor", "SELECT segmentacao AS valor")

PREMIUM_BY_SECTOR_SQL = PREMIUM_BY_SEGMENT_SQL.replace("SELECT porte AS valor", "SELECT setor AS valor")

_BROKER_DIAGNOSTICS_AGGS = """count(*) AS corretores, avg(indice) AS indice_medio, avg(meses_de_casa) AS meses_medio,
       CASE WHEN sum(contratos) <> 0 THEN CAST(sum(cancelados) AS DOUBLE) * 100 / CAST(sum(contratos) AS DOUBLE) END
       AS taxa_cancelamento,
       covar_pop(meses_de_casa, CAST(premio AS DOUBLE))
         / nullif(stddev_pop(meses_de_casa) * stddev_pop(CAST(premio AS DOUBLE)), 0) AS corr_meses_premio,
       covar_pop(meses_de_casa, premio_ano) / nullif(stddev_pop(meses_de_casa) * stddev_pop(premio_ano), 0)
       AS corr_meses_premio_ano"""

BROKER_INDEX_DIAGNOSTICS_SQL = f"""
WITH d AS (SELECT t.*, i.premio_ano, i.indice FROM broker_totals t
           LEFT JOIN broker_performance_index i ON t.corretor_id = i.corretor_id)
SELECT senioridade, {_BROKER_DIAGNOSTICS_AGGS} FROM d GROUP BY senioridade
UNION ALL
SELECT 'TODOS', {_BROKER_DIAGNOSTICS_AGGS} FROM d
"""

BROKER_RENEWAL_RATE_SQL = """
WITH c AS (SELECT corretor_id, contrato_id, bool_or(coalesce(status = 'RENOVADO', false)) AS r,
                  bool_or(coalesce(status = 'CANCELADO', false)) AS c
           FROM silver_contratos
           WHERE vigencia_fim > DATE '{ref}' - INTERVAL 12 MONTH AND vigencia_fim <= DATE '{ref}' GROUP BY 1, 2)
SELECT b.corretor_id, b.corretor_nome, count(*) AS vencidos, count(*) FILTER (WHERE r) AS renovados,
       count(*) FILTER (WHERE c AND NOT r) AS cancelados, count(*) FILTER (WHERE r) * 100.0 / count(*) AS taxa_renovacao
FROM c JOIN (SELECT DISTINCT corretor_id, corretor_nome FROM silver_corretores) b ON c.corretor_id = b.corretor_id
GROUP BY 1, 2
"""
