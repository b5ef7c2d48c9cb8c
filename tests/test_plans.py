"""Physical-plan checks: no row-at-a-time Python, no single-partition step over claims or members,
and date windows pushed into the scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from carteira.operators.stats import chi_square
from carteira.plans import actuarial, concentration, facts, segmentation, utilization
from carteira.plans.silver import clean_claims
from carteira.plans.warehouse import Warehouse

from .conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    return Warehouse(spark, data_dir("sf0.001"), "2025-06-30", location=str(tmp_path_factory.mktemp("wh")))


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")  # filters are cut off at 100 letters otherwise
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_builds_have_no_single_partition_step(wh):
    builds = [
        facts.fact_claims(wh["silver_utilizacao"], wh["silver_beneficiarios"], wh["silver_contratos"],
                          wh["dim_beneficiario"], wh["dim_empresa"], wh["dim_plano"], wh["dim_evento_saude"]),
        facts.fact_contract_month(wh["silver_contratos"], wh["silver_beneficiarios"], wh["silver_utilizacao"],
                                  wh["dim_empresa"], wh["dim_plano"], wh["dim_corretor"]),
        utilization.claims_wide(wh),
        concentration.member_cost(concentration.claims_with_member(wh)),
    ]
    for df in builds:
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan


def _partition_filters(df) -> str:
    return " ".join(re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", _plan(df)))


def test_windows_open_their_months_only(wh):
    found = _partition_filters(actuarial.employer_loss_ratio(wh, "2025-06-30"))
    assert re.search(r"sk_mes_competencia#\d+ > 20240630", found) and re.search(r"sk_mes_competencia#\d+ <= 20250630", found)
    claims = actuarial.claims_without_exposure(wh, "2025-06-30")
    assert re.search(r"mes_evento#\d+ >= 202407", _partition_filters(claims))
    assert "GreaterThanOrEqual(sk_data_evento,20240701)" in _plan(claims)
    months = {re.search(r"mes_evento=(\w+)", f)[1] for f in wh.claims_between(20240701, 20250630).inputFiles()}
    assert len(months) > 12  # files of the whole table; the scan below reads those of one year
    read = wh.claims_between(20240701, 20250630).select(F.input_file_name().alias("f")).distinct().collect()
    assert {re.search(r"mes_evento=(\w+)", r["f"])[1] for r in read} == {
        str(m) for m in [*range(202407, 202413), *range(202501, 202507)]}


def test_a_join_with_the_calendar_opens_its_months_only(wh):
    days = wh["dim_data"]
    joined = wh["fct_mensal_contrato"].join(days.where("ano = 2024"), F.col("sk_mes_competencia") == F.col("sk_data"))
    assert "dynamicpruning" in _partition_filters(joined)


def test_window_of_claims_equals_a_plain_filter(wh):
    plain = wh["fct_utilizacao"].where("sk_data_evento between 20240215 and 20250103")
    window = wh.claims_between(20240215, 20250103)
    assert window.columns == plain.columns and window.count() > 0
    assert window.exceptAll(plain).isEmpty() and plain.exceptAll(window).isEmpty()


def test_event_reports_read_the_fact_and_events_only(wh):
    events = utilization.claim_events(wh)
    for report in (utilization.cost_by_event_type, utilization.er_summary, utilization.er_by_specialty):
        scans = [line for line in _plan(report(events)).splitlines() if "FileScan" in line]
        assert scans and all("fct_utilizacao" in s or "dim_evento_saude" in s for s in scans)


def test_chi_square_joins_nothing(spark):
    table = spark.createDataFrame([("a", "x", 10), ("a", "y", 20), ("b", "x", 30), ("b", "y", 40)], "r string, c string, n int")
    test = chi_square(table, "r", "c", "n")
    assert "Join" not in _plan(test)
    assert test.first()["qui2"] == pytest.approx(0.446429, abs=1e-6)
    empty_cell = chi_square(table.where("n > 10"), "r", "c", "n").first()  # the table 0, 20 / 30, 40
    assert empty_cell["qui2"] == pytest.approx(11.000892857142857, rel=1e-9)


def test_wide_claims_broadcast_small_dimensions_only(wh):
    plan = _plan(utilization.claims_wide(wh))
    assert plan.count("BroadcastHashJoin") == 3  # employers, plans and events


def test_claims_meet_members_by_shuffle(wh):
    assert _plan(concentration.claims_with_member(wh)).count("BroadcastHashJoin") == 1  # events


def test_claimant_sketches_grow_with_their_groups(wh):
    plan = _plan(utilization.distinct_claimants_approx(wh))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_hospital_share_never_broadcasts_claims(wh):
    wide = utilization.claims_wide(wh)
    cohorts = wh["dim_beneficiario"].select("beneficiario_id", F.lit("A").alias("coorte"))
    plan = _plan(segmentation.cohort_hospital_share(cohorts, wide))
    assert plan.count("BroadcastHashJoin") == _plan(wide).count("BroadcastHashJoin")


def test_insurer_profile_reads_claims_once(wh):
    wide = utilization.claims_wide(wh)
    profile = segmentation.insurer_profile(segmentation.member_features(wide), wide)
    assert "FileScan" not in _plan(profile)  # every section starts from the stored members


def test_claims_travel_once_to_be_summed_by_contract_and_month(wh):
    plan = _plan(facts.monthly_claims(wh["silver_utilizacao"], wh["silver_beneficiarios"]))
    assert plan.count("Exchange hashpartitioning") == 3  # claims, members, and the sums


def test_member_cost_sums_claims_before_they_meet_members(wh):
    costs = concentration.member_cost_of_model(wh)
    want = concentration.member_cost(concentration.claims_with_member(wh))
    assert costs.schema.simpleString() == want.schema.simpleString()
    assert sorted(costs.collect()) == sorted(want.collect())
    assert re.search(r"hashpartitioning\(sk_beneficiario#\d+L.*\n.*HashAggregate\(keys=\[sk_beneficiario", _plan(costs))


def test_claims_travel_before_copies_are_looked_for(wh):
    plan = _plan(clean_claims(wh.raw("utilizacao")))
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]
