"""Claims meet their members as short rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from carteira.plans import concentration, segmentation, utilization
from carteira.plans.warehouse import Warehouse

from .conftest import same_rows
from .fixtures import raw_tables


@pytest.fixture(scope="module")
def model(spark):
    raw = raw_tables(spark)
    # made-up rows: claims without an id, a member and a contract listed twice with other values
    raw["utilizacao"] = raw["utilizacao"].unionByName(spark.createDataFrame(
        [(None, "100", "2025-02-10", "EXAME", "CARDIOLOGIA", "5,00"), (7, "102", "2025-02-11", "PRONTO-SOCORRO", "PEDIATRIA", "6,00"),
         (8, "101", "2025-02-12", None, "PEDIATRIA", "6,00")], raw["utilizacao"].schema))
    raw["beneficiarios"] = raw["beneficiarios"].unionByName(raw["beneficiarios"].where("beneficiario_id = 102").withColumn("sexo", F.lit("M")))
    raw["contratos"] = raw["contratos"].unionByName(raw["contratos"].where("contrato_id = 10").withColumn("plano_id", F.lit("1020")))
    return Warehouse(spark, "unused", "2025-06-30", raw_tables=raw)


def test_features_of_the_model_are_those_of_its_wide_claims(model):
    want = segmentation.member_features(utilization.claims_wide(model)).collect()
    assert len(want) == 4
    assert same_rows(segmentation.member_features_of_model(model).collect(), want) == (True, "")


def test_claims_meet_their_members_before_their_event_texts(model):
    plan = concentration.claims_with_member(model)._jdf.queryExecution().analyzed().toString()
    assert re.findall(r"Join (\w+)", plan)[0] == "Inner"  # the outermost join is that with the events


def test_labels_of_the_model_are_those_of_its_claims(model):
    claims = concentration.claims_with_member(model)
    ranked = concentration.ranked_member_cost(concentration.member_cost(claims))
    want = concentration.high_cost_claim_flags(claims, ranked).collect()
    assert same_rows(concentration.high_cost_claim_flags_of_model(model, ranked).collect(), want) == (True, "")
    assert {r["grupo"] for r in want} == {"HCC", "DEMAIS"}
