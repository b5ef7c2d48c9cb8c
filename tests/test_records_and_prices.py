"""Merged records, relinked claims, covered months, price lists and published reports. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carteira.plans import mart
from carteira.plans.warehouse import GOLD_TABLES, Warehouse

from .fixtures import raw_tables

CLAIMS = "evento_id long, beneficiario_id long, data_evento date, tipo_evento string, valor_sinistro decimal(18,2)"
MEMBERS = "beneficiario_id long, contrato_id long, empresa_id long, data_adesao date, data_cancelamento date"
CONTRACTS = "contrato_id long, empresa_id long, vigencia_inicio date, vigencia_fim date"


def day(text):
    return dt.date.fromisoformat(text)


def test_reports_are_replaced_whole(spark, tmp_path):
    wh = Warehouse(spark, "", raw_tables=raw_tables(spark))
    gold = {n: wh[n] for n in GOLD_TABLES}
    args = ("2025-06-30", ("2025-04-01", "2025-06-30"), "reports_test")
    first = sorted(map(tuple, mart.publish_reports(spark, gold, str(tmp_path), *args).collect()))
    assert len(first) == 7 and spark.table("reports_test.claims_wide").count() == dict((n, r) for n, r, _ in first)["claims_wide"]
    fewer = {**gold, "fct_utilizacao": gold["fct_utilizacao"].limit(0)}
    again = {r.relatorio: (r.linhas, r.total) for r in mart.publish_reports(spark, fewer, str(tmp_path), *args).collect()}
    assert again["claims_wide"] == (0, 0) and spark.table("reports_test.claims_wide").count() == 0
