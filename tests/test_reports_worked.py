"""Reports against values worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carteira.plans import actuarial, adhoc, commercial, concentration, segmentation, utilization
from carteira.plans.warehouse import GOLD_TABLES

FLAGS = ("evento_id bigint, beneficiario_id bigint, valor_sinistro decimal(18,2), idade int, faixa_etaria string, "
         "sexo string, tipo_beneficiario string, flag_ativo boolean, grupo string")


@pytest.fixture(scope="module")
def flags(spark):
    return spark.createDataFrame([
        (1, 1, Decimal(900), 60, "59+", "F", "TITULAR", True, "HCC"),
        (2, 1, Decimal(100), 60, "59+", "F", "TITULAR", True, "HCC"),
        (3, 2, Decimal(30), 20, "19-23", "M", "TITULAR", False, "DEMAIS"),
        (4, 3, Decimal(10), 40, "39-43", None, "DEPENDENTE", True, "DEMAIS"),
        (5, 3, None, 40, "39-43", None, "DEPENDENTE", True, "DEMAIS"),
        (6, None, Decimal(60), None, None, None, None, None, "DEMAIS")], FLAGS)


def test_cost_mix_ignores_claims_without_the_attribute(flags):
    got = {(r.dimensao, r.valor): (r.custo_hcc, r.custo_demais, r.pct_hcc, r.pct_demais)
           for r in concentration.high_cost_cost_mix(flags).collect()}
    assert got == {("FAIXA_ETARIA", "59+"): (1000, 0, 100.0, 0.0), ("FAIXA_ETARIA", "19-23"): (0, 30, 0.0, 75.0),
                   ("FAIXA_ETARIA", "39-43"): (0, 10, 0.0, 25.0), ("SEXO", "F"): (1000, 0, 100.0, 0.0),
                   ("SEXO", "M"): (0, 30, 0.0, 100.0)}


def test_demographics_share_cost_and_count_members_once(flags):
    got = {(r.dimensao, r.valor): (r.hcc, r.demais) for r in concentration.high_cost_demographics(flags).collect()}
    assert got["tipo_beneficiario", "TITULAR"] == (100.0, 75.0)
    assert got["tipo_beneficiario", "DEPENDENTE"] == (0.0, 25.0)
    assert got["idade_media", None] == (60.0, 30.0)
    assert got["pct_cancelados", None] == (0.0, 50.0)


def test_copay_means_and_p_values(spark):
    features = spark.createDataFrame(
        [(i, i % 2 == 0, Decimal(100 if i % 2 == 0 else 10), 2, 5.0) for i in range(40)] + [(99, None, Decimal(7), 1, 7.0)],
        "beneficiario_id bigint, flag_coparticipacao boolean, custo decimal(18,2), sinistros bigint, ticket double")
    wide = spark.createDataFrame([(0, "ELETIVO"), (0, "ELETIVO"), (1, "HOSPITALAR"), (None, "ELETIVO")],
                                 "beneficiario_id bigint, grupo_evento string")
    got = {r.metrica: r for r in segmentation.copay_comparison(features, wide, reps=200).collect()}
    assert set(got) == set(segmentation.COPAY_METRICS)
    assert (got["custo"].media_com, got["custo"].media_sem, got["custo"].p_valor) == (100.0, 10.0, 0.0)
    assert (got["sinistros"].media_com, got["sinistros"].media_sem, got["sinistros"].p_valor) == (2.0, 2.0, 1.0)
    assert (got["ELETIVO"].media_com, got["ELETIVO"].media_sem) == (0.1, 0.0)
    assert (got["HOSPITALAR"].media_com, got["HOSPITALAR"].media_sem) == (0.0, 0.05)


def test_insurer_profile(spark):
    features = spark.createDataFrame(
        [(1, "UM", Decimal(10), 1, 30), (2, "UM", Decimal(30), 3, 40), (3, "DOIS", Decimal(50), 2, 50), (4, None, Decimal(1), 1, 1)],
        "beneficiario_id bigint, operadora_nome string, custo decimal(18,2), sinistros bigint, idade int")
    wide = spark.createDataFrame([(7, 1, Decimal(100)), (5, 1, Decimal(80)), (6, 2, Decimal(120)), (8, 3, None)],
                                 "evento_id bigint, beneficiario_id bigint, preco_vida_mes decimal(18,2)")
    rows = segmentation.insurer_profile(features, wide).collect()
    one = next(r for r in rows if r.operadora_nome == "UM")
    assert (one.membros, one.custo_medio, one.custo_mediano, one.sinistros_por_membro, one.preco_medio) == (2, 20, 20, 2, 100)
    assert {r.secao for r in rows} == {"perfil", "kruskal_custo", "kruskal_sinistros", "kruskal_idade", "correlacao_preco_custo"}
    link = next(r for r in rows if r.secao == "correlacao_preco_custo")
    assert (link.membros, round(link.estatistica, 9)) == (2, 1.0)


def test_question_over_the_model_with_bound_values(spark):
    model = dict.fromkeys(GOLD_TABLES, spark.range(0))
    model["fct_utilizacao"] = spark.createDataFrame([(1, 20240701, 10), (1, 20250701, 99), (2, 20250101, 5)],
                                                    "sk_evento_saude int, sk_data_evento int, valor_sinistro int")
    model["dim_evento_saude"] = spark.createDataFrame([(1, "ELETIVO"), (2, "DIAGNOSTICO")],
                                                      "sk_evento_saude int, grupo_evento string")
    rows = adhoc.query_gold(spark, model, """
        SELECT grupo_evento, sum(valor_sinistro) AS custo FROM fct_utilizacao JOIN dim_evento_saude USING (sk_evento_saude)
        WHERE sk_data_evento BETWEEN :inicio AND :fim GROUP BY 1""", {"inicio": 20240701, "fim": 20250630}).collect()
    assert {(r.grupo_evento, r.custo) for r in rows} == {("ELETIVO", 10), ("DIAGNOSTICO", 5)}


def test_admissions_after_emergency_visits(spark):
    day = dt.date(2025, 1, 1)
    er, adm = "PRONTO-SOCORRO", "INTERNACAO"
    rows = [(1, er, "DERMATOLOGIA", 0), (1, er, "DERMATOLOGIA", 10), (1, adm, None, 12), (1, adm, None, 30),
            (2, er, "DERMATOLOGIA", 0), (2, adm, None, 0), (2, adm, None, 31),  # same day and day 31 do not count
            (3, er, "CARDIOLOGIA", 0), (3, adm, None, 30), (4, er, None, 0), (9, er, "DERMATOLOGIA", 0)]
    claims = spark.createDataFrame([(m, t, s, day + dt.timedelta(days=d)) for m, t, s, d in rows] + [(1, er, None, None)],
                                   "beneficiario_id bigint, tipo_evento string, especialidade string, data_evento date")
    members = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "beneficiario_id bigint")
    got = {r.flag_ps_evitavel: tuple(r)[1:] for r in utilization.er_admission_cascade(claims, members).collect()}
    assert got[True] == (3, 2, pytest.approx(200 / 3), 1, 7.0)
    assert got[False] == (2, 1, 50.0, 1, 30.0)


def test_renewals_count_a_contract_once(spark):
    d = dt.date
    contracts = spark.createDataFrame([
        (1, 10, d(2025, 6, 30), "CANCELADO"), (1, 10, d(2025, 6, 30), "RENOVADO"), (1, 11, d(2024, 7, 1), "CANCELADO"),
        (1, 12, d(2024, 6, 30), "RENOVADO"), (1, 13, d(2025, 1, 1), None), (1, 14, d(2025, 7, 1), "RENOVADO"),
        (None, 15, d(2025, 1, 1), "RENOVADO"), (8, 16, d(2025, 1, 1), "RENOVADO")],
        "corretor_id bigint, contrato_id bigint, vigencia_fim date, status string")
    brokers = spark.createDataFrame([(1, "ANA"), (2, "BIA")], "corretor_id bigint, corretor_nome string")
    rows = commercial.broker_renewal_rate(contracts, brokers, "2025-06-30").collect()
    assert [tuple(r) for r in rows] == [(1, "ANA", 3, 1, 1, pytest.approx(100 / 3))]


def test_loss_ratio_by_segment(spark):
    ratio = spark.createDataFrame(
        [(1, Decimal(100), Decimal(150), 150.0), (2, Decimal(300), Decimal(210), 70.0), (3, Decimal(0), Decimal(0), None)],
        "empresa_id bigint, premio decimal(28,2), sinistros decimal(28,2), sinistralidade double")
    employers = spark.createDataFrame([(1, "SAUDE", "GRANDE"), (2, "SAUDE", None), (3, None, None)],
                                      "empresa_id bigint, setor string, porte string")
    got = {(r.dimensao, r.valor): tuple(r)[2:] for r in actuarial.loss_ratio_by_segment(ratio, employers).collect()}
    assert got == {("CARTEIRA", "TOTAL"): (3, 2, 1, 110.0, 110.0, 90.0, 50), ("SETOR", "SAUDE"): (2, 2, 1, 110.0, 110.0, 90.0, 50),
                   ("SETOR", None): (1, 0, 0, None, None, None, 0), ("PORTE", "GRANDE"): (1, 1, 1, 150.0, 150.0, 150.0, 50),
                   ("PORTE", None): (2, 1, 0, 70.0, 70.0, 70.0, 0)}


def test_a_month_between_two_coverages_of_one_contract_is_not_allocated(spark):
    model = {
        "silver_contratos": spark.sql("""SELECT 1L contrato_id, date'2024-08-10' vigencia_inicio, date'2024-10-09' vigencia_fim
            UNION ALL SELECT 1L, date'2025-01-01', date'2025-02-01' UNION ALL SELECT 2L, NULL, date'2025-01-01'"""),
        "fct_utilizacao": spark.createDataFrame(
            [(20241031, 1, 1), (20241115, 1, 2), (20250228, 1, 4), (20250301, 1, 8), (20240731, 1, 16), (20250101, 2, 32),
             (20250101, 3, 64), (20250101, None, 128)], "sk_data_evento int, contrato_id long, valor_sinistro int")}
    found = {r["classe"]: (r["qtd"], int(r["custo"])) for r in actuarial.claim_allocation(model, "2025-06-30").collect()}
    assert found == {"ALOCADO": (2, 1 + 4), "BORDA": (2, 2 + 32), "APOS": (1, 8), "ANTES": (1, 16), "ORFAO": (2, 64 + 128)}
