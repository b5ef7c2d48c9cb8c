"""Who becomes costly, and who changes cohort: nothing outside the periods may matter. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carteira.plans import migration

MEMBERS = "beneficiario_id long, data_nascimento date, data_adesao date, data_cancelamento date"
CLAIMS = ("evento_id long, beneficiario_id long, data_evento date, tipo_evento string, especialidade string, "
          "valor_sinistro decimal(18,2)")


@pytest.fixture(scope="module")
def portfolio(spark):
    """Members who differ in how often they claim, year after year."""
    draw, start = random.Random(3), dt.date(2022, 7, 1)
    members, claims = [], []
    for i in range(600):
        gone = dt.date(2024, 6, 30) if i % 50 == 0 else dt.date(2024, 7, 1) if i % 50 == 1 else None
        members.append((i, dt.date(1950 + i % 60, 1, 1) if i % 9 else None, dt.date(2021, 1, 1), gone))
        for _ in range(int(draw.paretovariate(1.1)) % 60):
            claims.append((len(claims), i, start + dt.timedelta(draw.randrange(1095)), draw.choice(["EXAME", "INTERNACAO"]),
                           "X", round(draw.lognormvariate(5, 1), 2)))
    members.append((9_999, None, dt.date(2024, 7, 1), None))
    return spark.createDataFrame(members + members[:20], MEMBERS), spark.createDataFrame(
        [(*c[:5], None if c[0] % 40 == 0 else Decimal(str(c[5]))) for c in claims], CLAIMS)


def test_cohorts_that_stay_change_or_appear(spark):
    side = lambda rows: spark.createDataFrame(rows, "beneficiario_id long, cluster int, coorte string")
    moved = migration.cohort_migration(side([(1, 0, "A"), (2, 1, "B"), (3, 1, "B")]), side([(1, 3, "A"), (2, 0, "A"), (4, 2, "C")]))
    assert sorted(map(tuple, moved.collect())) == [
        (1, 0, "A", 3, "A", True), (2, 1, "B", 0, "A", False), (3, 1, "B", None, None, None), (4, None, None, 2, "C", None)]
    assert {tuple(r) for r in migration.migration_pairs(moved).collect()} == {
        ("A", "A", 1), ("B", "A", 1), ("B", None, 1), (None, "C", 1)}


def test_claims_outside_a_period_do_not_matter(spark):
    draw = random.Random(5)
    rows = [(20240101 + i % 28, i % 40, i % 3, i % 4, 0, i, 1, draw.randrange(1, 9_000)) for i in range(700)]
    other = [(20230101, 7, 1, 1, 0, 9_000 + i, 1, 10 ** 6) for i in range(30)]
    fact = ("sk_data_evento int, sk_beneficiario long, sk_empresa long, sk_plano long, sk_evento_saude long, evento_id long, "
            "contrato_id long, valor_sinistro int")
    model = {
        "dim_evento_saude": spark.createDataFrame([(0, "EXAME", "X", "DIAGNOSTICO", False)], "sk_evento_saude long, tipo_evento "
                                                  "string, especialidade string, grupo_evento string, flag_ps_evitavel boolean"),
        "dim_beneficiario": spark.range(40).selectExpr("id sk_beneficiario", "id beneficiario_id", "'F' sexo", "30 idade",
                                                       "'29-33' faixa_etaria", "'TITULAR' tipo_beneficiario"),
        "dim_empresa": spark.range(3).selectExpr("id sk_empresa", "'E' empresa_nome", "'S' setor", "'P' porte", "'SP' uf"),
        "dim_plano": spark.range(4).selectExpr("id sk_plano", "'P' plano_nome", "'O' operadora_nome", "'S' segmentacao",
                                               "'A' acomodacao", "true flag_coparticipacao", "1.0 preco_vida_mes")}
    found = []
    for claims in (rows, rows + other):
        whole = {**model, "fct_utilizacao": spark.createDataFrame(claims, fact)}
        cohorts = migration.period_cohorts(whole, 20240101, 20241231, lambda name, build: build())
        found.append(sorted((r["beneficiario_id"], r["coorte"]) for r in cohorts.collect()))
    assert found[0] == found[1] and len(found[0]) == 40
    assert migration.period_cohorts(whole, 20200101, 20201231, lambda name, build: build()).count() == 0
