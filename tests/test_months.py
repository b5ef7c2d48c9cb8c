"""Tables by month: deliveries of claims and running totals replace only the months they change. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

from carteira.plans import incremental
from carteira.plans.warehouse import Warehouse

from .fixtures import raw_tables


def _months(standing):
    return {(r["tabela"], r["mes"]): r["pasta"] for r in standing.stored.state() if r["tabela"] != "entrega"}


def test_a_delivery_rewrites_only_its_months_and_equals_a_full_build(spark, tmp_path):
    raw = raw_tables(spark)
    full = Warehouse(spark, "", raw_tables=raw)
    standing = incremental.StandingWarehouse(spark, full, str(tmp_path / "standing"))
    first = raw["utilizacao"].where("evento_id <> 2")
    standing.add_claims(first)
    before = _months(standing)
    second = raw["utilizacao"].where("evento_id in (1, 2)")  # a new event pair, and a claim that came before
    standing.add_claims(second)
    after = _months(standing)
    changed = {key for key in after if after[key] != before.get(key)}
    assert changed == {("silver_utilizacao", 202502), ("fct_utilizacao", 202502), ("fct_mensal_contrato", 202502),
                       ("dim_evento_saude", None)}
    assert {(r["tabela"], r["ano_mes"]) for r in standing.months().where("regravado").collect()} == {
        ("fct_utilizacao", "2025-02"), ("fct_mensal_contrato", "2025-02")}

    events = standing.stored.table("dim_evento_saude")
    named = lambda fact, dim: sorted(map(str, fact.join(dim, "sk_evento_saude", "left").select(
        "sk_data_evento", "sk_beneficiario", "sk_empresa", "sk_plano", "evento_id", "contrato_id", "valor_sinistro",
        "tipo_evento", "especialidade", "grupo_evento").collect()))
    assert named(standing.stored.table("fct_utilizacao"), events) == named(full["fct_utilizacao"], full["dim_evento_saude"])
    snapshot = full["fct_mensal_contrato"]
    assert sorted(map(str, standing.stored.table("fct_mensal_contrato").select(snapshot.columns).collect())) == sorted(
        map(str, snapshot.collect()))

    lists = len(list((tmp_path / "standing" / "lists").iterdir()))
    standing.add_claims(second)
    standing.add_claims(first)
    assert _months(standing) == after and len(list((tmp_path / "standing" / "lists").iterdir())) == lists
