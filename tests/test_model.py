"""The warehouse model on a hand-built portfolio: grains, keys, worked examples and awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carteira.plans import actuarial, commercial, concentration
from carteira.plans.warehouse import GOLD_TABLES, Warehouse

from .fixtures import raw_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, "unused", "2025-06-30", raw_tables=raw_tables(spark))


def test_exact_repeats_dropped_before_cleaning(wh):
    assert wh["silver_utilizacao"].count() == 5
    assert wh["silver_operadoras"].count() == 2


def test_dimension_keys_are_dense(wh):
    for name, sk in [("dim_empresa", "sk_empresa"), ("dim_plano", "sk_plano"), ("dim_beneficiario", "sk_beneficiario")]:
        keys = sorted(r[0] for r in wh[name].select(sk).collect())
        assert keys == list(range(1, len(keys) + 1))
    assert wh["dim_data"].count() == 2556


def test_broker_tenure_and_member_flags(wh):
    tenure = {r["corretor_id"]: r["meses_de_casa"] for r in wh["dim_corretor"].collect()}
    assert tenure == {1: 1, 2: 0}
    members = {r["beneficiario_id"]: r for r in wh["dim_beneficiario"].collect()}
    assert members[101]["flag_ativo"] is False  # cancelled on the reference date
    assert members[103]["faixa_etaria"] == "59+" and members[103]["idade"] is None


def test_contract_month_grid(wh):
    fmc = wh["fct_mensal_contrato"]
    months = {r["contrato_id"]: r["n"] for r in fmc.groupBy("contrato_id").count().withColumnRenamed("count", "n").collect()}
    assert months[10] == 13 and months[11] == 13 and months[14] == 13
    assert 12 not in months and 13 not in months  # reversed or NULL coverage gives no rows
    jan = {r["contrato_id"]: r for r in fmc.where("ano_mes = '2025-01'").collect()}
    assert jan[10]["vidas_ativas"] == 1 and jan[10]["qtd_eventos_mes"] == 1
    assert jan[11]["premio_competencia"] is None and jan[11]["vidas_ativas"] == 1
    jun = {r["contrato_id"]: r for r in fmc.where("ano_mes = '2025-06'").collect()}
    assert jun[10]["vidas_ativas"] == 2  # cancelled on 2025-06-30, still active that month


def test_worked_loss_ratio(wh):
    rows = {r["empresa_id"]: r for r in actuarial.employer_loss_ratio(wh, "2025-06-30").collect()}
    # employer 1: contract 10 earns 7 months x 16,782.14; contract 14 earns 12 months x 500
    premium = 16782.14 * 7 + 500 * 12
    assert float(rows[1]["premio"]) == pytest.approx(premium)
    assert float(rows[1]["sinistros"]) == pytest.approx(1431446.60 + 100.0)
    assert rows[1]["sinistralidade"] == pytest.approx((1431446.60 + 100.0) / premium * 100)
    assert rows[2]["sinistralidade"] is None  # no premium, no ratio


def test_claim_allocation_adds_up(wh):
    parts = {r["classe"]: r for r in actuarial.claim_allocation(wh, "2025-06-30").collect()}
    assert parts["ORFAO"]["qtd"] == 2  # unknown member, member without contract
    total = sum(float(r["custo"]) for r in parts.values())
    assert total == pytest.approx(1431446.60 + 100.0 + 50.0)


def test_fact_claims_keeps_orphans(wh):
    facts = {r["evento_id"]: r for r in wh["fct_utilizacao"].collect()}
    assert facts[3]["sk_beneficiario"] is None and facts[3]["sk_evento_saude"] is None
    assert facts[1]["sk_plano"] is not None and facts[1]["contrato_id"] == 10


def test_ticket_per_life(wh):
    fc = {r["contrato_id"]: r for r in wh["fct_contratos"].collect()}
    assert float(fc[10]["ticket_por_vida"]) == pytest.approx(1678.21)
    assert fc[14]["ticket_por_vida"] is None and fc[11]["valor_anualizado"] is None


def test_contracts_in_force_and_expiring(wh):
    inforce = {r["contrato_id"] for r in commercial.contracts_in_force(wh).collect()}
    assert inforce == {10, 11, 14}
    expiring = {r["contrato_id"] for r in commercial.expiring_contracts(wh, "2025-06-30").collect()}
    assert expiring == {14}


def test_concentration_on_tiny_model(wh):
    claims = concentration.claims_with_member(wh)
    costs = concentration.member_cost(claims)
    assert {r["beneficiario_id"] for r in costs.collect()} == {100, 101, 102, 103}
    curve = concentration.lorenz_curve(concentration.ranked_member_cost(costs)).orderBy("posicao").collect()
    assert curve[0]["pct_custo"] == 0 and curve[-1]["pct_custo"] == pytest.approx(100.0)


def test_refresh_is_idempotent(spark, tmp_path):
    from carteira.plans.warehouse import warehouse_refresh
    from .conftest import data_dir
    first = sorted(tuple(r) for r in warehouse_refresh(spark, data_dir("sf0.001"), str(tmp_path)).collect())
    again = sorted(tuple(r) for r in warehouse_refresh(spark, data_dir("sf0.001"), str(tmp_path)).collect())
    assert first == again and len(first) == 16
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("gold", "dim_data")] == 2556
    assert {name for layer, name in counts if layer == "gold"} == set(GOLD_TABLES)


def test_concurrent_requests_build_each_table_once(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from .conftest import data_dir
    wh = Warehouse(spark, data_dir("sf0.001"), "2025-06-30", location=str(tmp_path))
    names = ["fct_mensal_contrato", "fct_utilizacao", "fct_contratos", "fct_mensal_contrato", "dim_empresa"]
    with ThreadPoolExecutor(max_workers=5) as pool:
        frames = list(pool.map(wh.__getitem__, names))
    assert frames[0] is frames[3]
    assert frames[0].count() == wh.counts["fct_mensal_contrato"]


def test_band_boundaries(spark):
    ratios = spark.createDataFrame([(1, 70.0), (2, 100.0), (3, 69.999999), (4, None)],
                                   "empresa_id long, sinistralidade double")
    dims = spark.createDataFrame([(1, "EMPRESA A LTDA", "S", "P"), (2, "EMPRESA B LTDA", "S", "P"),
                                  (3, "EMPRESA C LTDA", "S", "P"), (4, "OUTRA", "S", "P")],
                                 "empresa_id long, empresa_nome string, setor string, porte string")
    bands = {r["empresa_id"]: (r["faixa"], r["codigo"]) for r in actuarial.loss_ratio_risk_bands(ratios, dims).collect()}
    assert bands == {1: ("ALERTA", "A"), 2: ("CRITICO", "B"), 3: ("ACEITAVEL", "C"), 4: ("ACEITAVEL", None)}


def test_tie_at_the_high_cost_cut(spark):
    # 40 made-up members: ceil(40 * 5 / 100) = 2 are HCC; members 7 and 9 tie for second place
    costs = spark.createDataFrame([(i, 10.0) for i in range(1, 41) if i not in (3, 7, 9)]
                                  + [(3, 99.0), (7, 50.0), (9, 50.0)], "beneficiario_id long, custo double")
    claims = costs.select("beneficiario_id", (costs["beneficiario_id"] * 10).alias("evento_id"),
                          costs["custo"].alias("valor_sinistro"))
    for c in ("tipo_evento", "especialidade", "faixa_etaria", "sexo", "tipo_beneficiario"):
        claims = claims.withColumn(c, F.lit(None).cast("string"))
    claims = claims.withColumn("idade", F.lit(None).cast("int")).withColumn("flag_ativo", F.lit(True))
    ranked = concentration.ranked_member_cost(costs)
    flags = {r["beneficiario_id"]: r["grupo"] for r in concentration.high_cost_claim_flags(claims, ranked).collect()}
    assert [m for m, g in sorted(flags.items()) if g == "HCC"] == [3, 7]


def test_employer_with_claims_but_no_covered_month(wh):
    rows = {r["empresa_id"]: r for r in actuarial.claims_without_exposure(wh, "2025-06-30").collect()}
    assert set(rows) == {3} and rows[3]["qtd"] == 1


def test_numbering_survives_the_write_path(spark, tmp_path):
    # writing a numbered table lets adaptive execution plan the size and position branches
    # separately; keys must still be exactly 1..N
    from carteira.operators.ordering import number_rows
    from carteira.plans.silver import clean_members
    from carteira.sources.raw import read_raw
    from carteira.sources.storage import publish_table

    from .conftest import data_dir
    members = clean_members(read_raw(spark, data_dir("sf0.1"), "beneficiarios"))
    publish_table(members, str(tmp_path / "members"))
    stored = spark.read.parquet(str(tmp_path / "members"))
    publish_table(number_rows(stored, ["beneficiario_id"], "sk"), str(tmp_path / "numbered"))
    row = spark.read.parquet(str(tmp_path / "numbered")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sk").alias("d"), F.min("sk").alias("lo"),
        F.max("sk").alias("hi")).first()
    assert row["n"] == row["d"] == row["hi"] and row["lo"] == 1


def test_refresh_registers_catalog_tables(spark, tmp_path):
    from carteira.plans.warehouse import GOLD_DATABASE, warehouse_refresh
    from .conftest import data_dir
    audit = {r["table_name"]: r["row_count"] for r in warehouse_refresh(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    assert spark.table(f"{GOLD_DATABASE}.fct_mensal_contrato").count() == audit["fct_mensal_contrato"]
    assert spark.table(f"{GOLD_DATABASE}.dim_data").count() == 2556
