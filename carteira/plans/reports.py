"""Report entry points: each takes (spark, raw_dir) and returns a lazy DataFrame.

They resolve the session's shared warehouse for ``raw_dir`` (silver and gold
are published once under the cluster's checkpoint folder and reused, as are
the claim-level tables many reports share: claims with member attributes,
wide claims, member cost, high-cost flags and member features), then run
the named report with the portfolio defaults: reference date 2025-06-30,
trailing twelve months, second quarter of 2025 for contracts in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira import DEFAULT_REF_DATE as REF
from carteira.plans import (actuarial, adhoc, commercial, concentration, employer_use, exposure, mart, migration,
                            pricing, quality, records, risk, segmentation, utilization, warehouse)
from carteira.plans.warehouse import session_location, warehouse_for
from carteira.sources import raw, storage
from carteira.sources.raw import ENTITIES
from carteira.streaming import claims as stream

QUARTER = ("2025-04-01", "2025-06-30")
USE_PERIODS = [("2025-04", "2025-06"), ("2024-07", "2025-06"), ("2023-07", "2024-06")]
RISK_CUTOFF = "2024-06-30"
YEARS = ((20230701, 20240630), (20240701, 20250630))
CLAIM_FILES = "utilizacao*.parquet"  # raw claim files in the extract folder


def _wh(spark: SparkSession, raw_dir: str):
    return warehouse_for(spark, raw_dir, REF)


# Silver and gold tables ---------------------------------------------------
def clean_insurers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver insurers: numeric ids, folded names; exact raw repeats dropped."""
    return _wh(spark, raw_dir)["silver_operadoras"]


def clean_plans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver plans: folded text, insurer id from text, price per life as money."""
    return _wh(spark, raw_dir)["silver_planos"]


def clean_brokers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver brokers: folded name, region and seniority; hiring date parsed."""
    return _wh(spark, raw_dir)["silver_corretores"]


def clean_employers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver employers: folded text, states as two-letter codes, start date parsed."""
    return _wh(spark, raw_dir)["silver_empresas"]


def clean_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver contracts: ids from text, sale and coverage dates, monthly premium, status."""
    return _wh(spark, raw_dir)["silver_contratos"]


def clean_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver members: sex recoded, member type normalised, birth, join and cancel dates."""
    return _wh(spark, raw_dir)["silver_beneficiarios"]


def clean_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver claims: member id from text, event date, folded type and specialty, amount."""
    return _wh(spark, raw_dir)["silver_utilizacao"]


def dim_employer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employer dimension with surrogate keys in employer-id order."""
    return _wh(spark, raw_dir)["dim_empresa"]


def dim_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plan dimension with the insurer flattened in and a co-pay flag."""
    return _wh(spark, raw_dir)["dim_plano"]


def dim_broker(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Broker dimension with tenure in whole months at the reference date."""
    return _wh(spark, raw_dir)["dim_corretor"]


def dim_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Member dimension with age, age band and active flag at the reference date."""
    return _wh(spark, raw_dir)["dim_beneficiario"]


def dim_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event dimension: observed (type, specialty) pairs, event group, avoidable-ER flag."""
    return _wh(spark, raw_dir)["dim_evento_saude"]


def fact_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contract fact: date keys, dimension keys, annualised premium and premium per life."""
    return _wh(spark, raw_dir)["fct_contratos"]


def fact_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claim fact: each claim resolved to member, contract, employer, plan and event keys."""
    return _wh(spark, raw_dir)["fct_utilizacao"]


def fact_contract_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contract x accounting-month snapshot: premium, active lives, claims of the month."""
    return _wh(spark, raw_dir)["fct_mensal_contrato"]


# Commercial ---------------------------------------------------------------
def plan_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct contracts sold and lives per plan over the trailing twelve months."""
    return commercial.plan_sales(_wh(spark, raw_dir), REF)


def top_plans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten best-selling plans of the trailing year, flagging ties for the maximum."""
    return commercial.top_plans(plan_sales(spark, raw_dir))


def employer_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly premium sold per employer (name, sector, size) over the trailing year."""
    return commercial.employer_premium(_wh(spark, raw_dir), REF)


def top_account_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of the trailing-year premium held by the five and ten largest employers."""
    return commercial.top_account_share(employer_premium(spark, raw_dir))


def contracts_in_force(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts whose coverage overlaps the second quarter of 2025, with broker attributes."""
    return commercial.contracts_in_force(_wh(spark, raw_dir), *QUARTER)


def broker_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per broker: premium, contracts, lives and cancellations among contracts in force."""
    return commercial.broker_totals(contracts_in_force(spark, raw_dir))


def broker_performance_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """0-100 broker index from premium, contracts and lives per year of tenure."""
    return commercial.broker_performance_index(broker_totals(spark, raw_dir))


def broker_index_diagnostics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Broker index, tenure and cancellation rate by seniority, with tenure-sales correlations."""
    totals = broker_totals(spark, raw_dir)
    return commercial.broker_index_diagnostics(commercial.broker_performance_index(totals), totals)


def expiring_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts whose coverage ended in the 30 days up to the reference date."""
    return commercial.expiring_contracts(_wh(spark, raw_dir), REF)


def value_at_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Premium and lives among expiring contracts, split into cancelled and renewed."""
    return commercial.value_at_risk(expiring_contracts(spark, raw_dir))


def broker_renewal_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each broker's contracts that ended in the trailing twelve months and were renewed."""
    wh = _wh(spark, raw_dir)
    return commercial.broker_renewal_rate(wh["silver_contratos"], wh["silver_corretores"], REF)


def upcoming_renewals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts whose coverage ends in the 30 days after the reference date."""
    return commercial.expiring_contracts(_wh(spark, raw_dir), REF, direction="next")


def sales_share_by_segmentation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plan sales share and spread of sales per plan, by segmentation."""
    return commercial.sales_share(plan_sales(spark, raw_dir), "segmentacao")


def premium_by_sector(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing-year premium by employer sector: employers, total, share, mean, median."""
    return commercial.premium_by_segment(employer_premium(spark, raw_dir), "setor")


def sales_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plan sales share and spread of sales per plan, by insurer."""
    return commercial.sales_share(plan_sales(spark, raw_dir), "operadora_nome")


def premium_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing-year premium by company size: employers, total, share, mean, median."""
    return commercial.premium_by_segment(employer_premium(spark, raw_dir), "porte")


# Actuarial ----------------------------------------------------------------
def employer_loss_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loss ratio per employer: claims over earned premium in the trailing twelve months."""
    return actuarial.employer_loss_ratio(_wh(spark, raw_dir), REF)


def loss_ratio_risk_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each employer's loss ratio classed acceptable, alert (>= 70) or critical (>= 100)."""
    wh = _wh(spark, raw_dir)
    return actuarial.loss_ratio_risk_bands(actuarial.employer_loss_ratio(wh, REF), wh["dim_empresa"])


def portfolio_risk_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employers per risk band and the premium-weighted portfolio loss ratio."""
    wh = _wh(spark, raw_dir)
    ratio = actuarial.employer_loss_ratio(wh, REF)
    return actuarial.portfolio_risk_summary(actuarial.loss_ratio_risk_bands(ratio, wh["dim_empresa"]), ratio)


def loss_ratio_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean, median and weighted loss ratio, flagged employers and technical loss: portfolio, sectors, sizes."""
    wh = _wh(spark, raw_dir)
    return actuarial.loss_ratio_by_segment(actuarial.employer_loss_ratio(wh, REF), wh["dim_empresa"])


def technical_loss_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employers ranked by claims minus premium, with flagged counts and a watch flag."""
    wh = _wh(spark, raw_dir)
    ratio = actuarial.employer_loss_ratio(wh, REF)
    return actuarial.technical_loss_ranking(actuarial.loss_ratio_risk_bands(ratio, wh["dim_empresa"]), ratio)


def pmpm_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per accounting month: active lives, premium, claims and both per member per month."""
    return actuarial.pmpm_trend(_wh(spark, raw_dir))


def earned_vs_annualized_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exposure months per contract and the annualised-to-earned premium factor."""
    return actuarial.earned_vs_annualized_premium(_wh(spark, raw_dir), REF)


def claim_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Window claim cost split into allocated, after, before, edge and orphan parts."""
    return actuarial.claim_allocation(_wh(spark, raw_dir), REF)


def post_coverage_diagnosis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims after coverage: count, cost, median delay and share covered by another contract."""
    return actuarial.post_coverage_diagnosis(_wh(spark, raw_dir), REF)


def loss_ratio_by_employer_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loss ratio per employer with claims attributed through the member's employer."""
    return actuarial.loss_ratio_by_employer_month(_wh(spark, raw_dir), REF)


def claims_without_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employers with claims in the window but no covered month."""
    return actuarial.claims_without_exposure(_wh(spark, raw_dir), REF)


# Concentration and high-cost claimants --------------------------------------
def claims_with_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All claims with event attributes and the claimant's member attributes."""
    wh = _wh(spark, raw_dir)
    return wh.derived("claims_with_member", lambda: concentration.claims_with_member(wh))


def member_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total claim cost and claim count per claimant member."""
    wh = _wh(spark, raw_dir)
    return wh.derived("member_cost", lambda: concentration.member_cost_of_model(wh))


def ranked_member_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members ranked by cost with accumulated cost; published once for the reports that need the order."""
    return _wh(spark, raw_dir).derived(
        "ranked_member_cost", lambda: concentration.ranked_member_cost(member_cost(spark, raw_dir)))


def lorenz_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative share of members against cumulative share of cost, costliest first."""
    return concentration.lorenz_curve(ranked_member_cost(spark, raw_dir))


def top_cost_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of cost held by the top 1, 2, 5, 10, 20 and 50 percent of members."""
    return concentration.top_cost_share(ranked_member_cost(spark, raw_dir))


def member_cost_gini(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gini coefficient of claim cost across claimant members."""
    return concentration.member_cost_gini(member_cost(spark, raw_dir))


def population_for_half_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Percent of claimant members that account for half of all cost."""
    return concentration.population_for_half_cost(lorenz_curve(spark, raw_dir))


def high_cost_claim_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every claim labelled HCC (member in the top 5% by cost) or DEMAIS."""
    wh = _wh(spark, raw_dir)
    return wh.derived("high_cost_claim_flags", lambda: concentration.high_cost_claim_flags_of_model(
        wh, ranked_member_cost(spark, raw_dir)))


def frequency_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Frequency, severity and cost per member for HCC against the rest, with ratios."""
    return concentration.frequency_severity(high_cost_claim_flags(spark, raw_dir))


def age_histogram_by_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claim-weighted age density in five-year bins, HCC against the rest."""
    return concentration.age_histogram_by_group(high_cost_claim_flags(spark, raw_dir))


def median_age_by_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact claim-weighted median age per group."""
    return concentration.median_age_by_group(high_cost_claim_flags(spark, raw_dir))


def cost_mix_by_event_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each event type's share of cost within HCC and within the rest."""
    return concentration.cost_mix_by_event_type(high_cost_claim_flags(spark, raw_dir))


def cost_mix_gap_by_specialty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap in specialty cost shares between HCC and the rest, in points."""
    return concentration.cost_mix_gap_by_specialty(high_cost_claim_flags(spark, raw_dir))


def high_cost_cost_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the cost of high-cost claimants and of the rest divides by age band and by sex."""
    return concentration.high_cost_cost_mix(high_cost_claim_flags(spark, raw_dir))


def high_cost_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """HCC against the rest: cost by age band, sex and member type; members' mean age and cancellations."""
    return concentration.high_cost_demographics(high_cost_claim_flags(spark, raw_dir))


def member_cost_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median, mean, 90th percentile and maximum cost per claimant member."""
    return concentration.member_cost_distribution(member_cost(spark, raw_dir))


def member_cost_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate member-cost percentiles (sketch-based) for large portfolios."""
    return concentration.member_cost_quantiles_approx(member_cost(spark, raw_dir))


def distinct_claimants_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct claimants per employer and event month (HyperLogLog)."""
    return utilization.distinct_claimants_approx(_wh(spark, raw_dir))


# Utilisation ----------------------------------------------------------------
def claims_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims with event, member, employer and plan attributes for segmentation."""
    wh = _wh(spark, raw_dir)
    return wh.derived("claims_wide", lambda: utilization.claims_wide(wh))


def cost_by_event_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume, cost, mean ticket and shares per event type, orphans included."""
    return utilization.cost_by_event_type(utilization.claim_events(_wh(spark, raw_dir)))


def cost_by_specialty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume, cost, ticket and cost share per specialty, with the mean share."""
    return utilization.cost_by_specialty(utilization.claim_events(_wh(spark, raw_dir)))


def er_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Emergency visits and cost, and the avoidable part, as shares of the portfolio."""
    return utilization.er_summary(utilization.claim_events(_wh(spark, raw_dir)))


def er_by_specialty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Avoidable and other emergency visits per specialty."""
    return utilization.er_by_specialty(utilization.claim_events(_wh(spark, raw_dir)))


def er_recurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members by number of avoidable emergency visits."""
    return utilization.er_recurrence(utilization.member_er_use(_wh(spark, raw_dir)))


def er_admission_cascade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often avoidable and other emergency visits are followed by an admission within thirty days."""
    wh = _wh(spark, raw_dir)
    return utilization.er_admission_cascade(wh["silver_utilizacao"], wh["silver_beneficiarios"])


def event_group_savings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost per event group and the saving from cutting it by 10%."""
    return utilization.event_group_savings(utilization.claim_events(_wh(spark, raw_dir)))


def flag_dependency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether specialty alone determines the avoidable-ER flag within ER visits."""
    return utilization.flag_dependency_check(utilization.claim_events(_wh(spark, raw_dir)))


# Segmentation and statistics ----------------------------------------------
def member_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One feature row per claimant member: cost, claims, ticket, ER visits, attributes."""
    wh = _wh(spark, raw_dir)
    return wh.derived("member_features", lambda: segmentation.member_features_of_model(wh))


def permutation_test_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Permutation test (4,000 shuffles) of mean member cost across company sizes."""
    return segmentation.permutation_test_cost(member_features(spark, raw_dir), "porte")


def screen_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Permutation tests of member cost across ten attributes, ranked by effect size."""
    return segmentation.screen_dimensions(member_features(spark, raw_dir))


def log_standardize_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """z-scores of log claim count and log ticket per member."""
    return segmentation.log_standardize_features(member_features(spark, raw_dir))


def _cohorts(spark: SparkSession, raw_dir: str):
    wh = _wh(spark, raw_dir)
    features = member_features(spark, raw_dir)
    clusters = wh.derived("member_clusters", lambda: segmentation.cluster_members(
        segmentation.log_standardize_features(features)))
    return clusters, features


def cluster_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four k-means clusters of members by standardized claim count and ticket."""
    return _cohorts(spark, raw_dir)[0]


def name_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each member's cluster named as a cost cohort from the cluster's mean cost and claims."""
    clusters, features = _cohorts(spark, raw_dir)
    return segmentation.name_cohorts(clusters, features)


def cohort_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Size, mean use and cost share of each member cohort."""
    clusters, features = _cohorts(spark, raw_dir)
    return segmentation.cohort_profile(segmentation.name_cohorts(clusters, features), features)


def cohort_composition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohort x age-band percentages, each cohort summing to 100."""
    clusters, features = _cohorts(spark, raw_dir)
    return segmentation.cohort_composition(segmentation.name_cohorts(clusters, features), features)


def cohort_chi_square(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chi-square tests of cohort against co-pay, sector, size, age band and insurer."""
    clusters, features = _cohorts(spark, raw_dir)
    return segmentation.cohort_chi_square(segmentation.name_cohorts(clusters, features), features)


def cohort_hospital_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hospital share of each cohort's claim cost."""
    clusters, features = _cohorts(spark, raw_dir)
    return segmentation.cohort_hospital_share(segmentation.name_cohorts(clusters, features),
                                              claims_wide(spark, raw_dir))


def age_spearman(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spearman correlation of member age with claim count and with cost."""
    return segmentation.age_spearman(member_features(spark, raw_dir))


def surgery_kruskal_wallis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kruskal-Wallis test of surgery claim amounts across specialties."""
    return segmentation.surgery_kruskal_wallis(utilization.claim_events(_wh(spark, raw_dir)))


def er_admission_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spearman correlation of a member's avoidable ER visits and admissions."""
    return segmentation.er_admission_correlation(utilization.member_er_use(_wh(spark, raw_dir)))


def copay_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-member means with and without co-pay for six metrics, with permutation p-values."""
    return segmentation.copay_comparison(member_features(spark, raw_dir), claims_wide(spark, raw_dir))


def insurer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per insurer cost and use profile, Kruskal-Wallis tests and a price-cost correlation."""
    return segmentation.insurer_profile(member_features(spark, raw_dir), claims_wide(spark, raw_dir))


def cohort_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each member's cost cohort in two years in a row; the counts per pair of cohorts are written as a table."""
    wh = _wh(spark, raw_dir)
    moved = wh.derived("cohort_migration", lambda: migration.cohort_migration(
        *[migration.period_cohorts(wh, *year, wh.derived) for year in YEARS]))
    wh.derived("cohort_migration_pairs", lambda: migration.migration_pairs(moved))
    return moved


def high_cost_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance of each member to be among the costliest five percent of the coming year, beside the outcome."""
    wh = _wh(spark, raw_dir)
    return wh.derived("high_cost_risk", lambda: risk.high_cost_risk_model(
        wh["silver_beneficiarios"], wh["silver_utilizacao"], RISK_CUTOFF))


# Quality ------------------------------------------------------------------
def data_quality_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of data defects: orphans, missing premium or sex, duplicate keys, bad coverage."""
    return quality.data_quality_audit(_wh(spark, raw_dir))


# Storage, refresh and ad hoc SQL -------------------------------------------
def _location(spark: SparkSession, raw_dir: str, leaf: str) -> str:
    base = session_location(spark, raw_dir, REF)
    if not base:
        raise ValueError("this job publishes tables: set spark.checkpoint.dir to a shared folder")
    return f"{base}/{leaf}"


def bronze_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land all seven raw entities as bronze text tables; returns the claims table."""
    location = _location(spark, raw_dir, "bronze")
    for entity in ENTITIES:
        storage.publish_version(raw.bronze_ingest(spark, raw_dir, entity), storage.table_path(location, "bronze", entity))
    return storage.read_layer(spark, location, "bronze", "utilizacao")


def row_count_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the seven raw extracts, repeated rows counted every time."""
    return storage.row_count_audit({e: raw.read_raw(spark, raw_dir, e) for e in ENTITIES})


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean all seven raw entities, publish the silver tables and return their row counts."""
    return warehouse.silver_refresh(spark, raw_dir, _location(spark, raw_dir, "refresh"))


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish silver, then build and publish the nine gold tables; returns their row counts."""
    location = _location(spark, raw_dir, "refresh")
    warehouse.silver_refresh(spark, raw_dir, location)
    return warehouse.gold_refresh(spark, raw_dir, location, REF)


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full raw -> silver -> gold rebuild; returns the 16-row audit (layer, table, rows)."""
    return warehouse.warehouse_refresh(spark, raw_dir, _location(spark, raw_dir, "refresh"), REF)


def query_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Example ad hoc question: claims and cost per event group in a bound date range."""
    return adhoc.query_gold(spark, _wh(spark, raw_dir), adhoc.COST_BY_EVENT_GROUP_SQL,
                            {"inicio": 20240701, "fim": 20250630})


# Exposure, prices and repaired records --------------------------------------
def member_exposure_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims and cost per covered month of each member over the trailing twelve months."""
    wh = _wh(spark, raw_dir)
    return exposure.member_exposure_rates(wh["silver_utilizacao"], wh["silver_beneficiarios"], REF)


def claims_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasonal index of claims and cost per covered life, by event group and calendar month, over three years."""
    wh = _wh(spark, raw_dir)
    return exposure.claims_seasonality(wh["silver_utilizacao"], wh["silver_beneficiarios"], REF)


def plan_price_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was sold under each price list of a plan, and how premium per life followed the price."""
    prices = pricing.clean_price_lists(spark.read.parquet(raw.raw_path(raw_dir, "precos_plano")))
    return pricing.plan_price_effects(prices, _wh(spark, raw_dir)["silver_contratos"])


def relink_claims_to_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims booked on the contract in force on the event date; written as a table."""
    wh = _wh(spark, raw_dir)
    return wh.derived("relinked_claims", lambda: records.relink_claims_to_contracts(
        wh["silver_utilizacao"], wh["silver_beneficiarios"], wh["silver_contratos"]))


def consolidate_resent_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge re-sent rows into one record per id and set contradictions aside; returns counts per table."""
    return records.consolidate_resent_records(_wh(spark, raw_dir), _location(spark, raw_dir, "records"))


def employer_use_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claimants and typical amounts of each employer over three periods, from stored monthly summaries."""
    wh = _wh(spark, raw_dir)
    merged = lambda table, key: records.merge_records(wh[f"silver_{table}"], key)
    return employer_use.employer_use_by_period(wh.derived("employer_monthly_use", lambda: employer_use.monthly_use(
        merged("utilizacao", "evento_id"), merged("beneficiarios", "beneficiario_id"))), USE_PERIODS)


def report_mart_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the seven standing reports from the stored gold tables; gold is built only where none is stored."""
    location = _location(spark, raw_dir, "refresh")
    if any(storage.newest_version(spark, storage.table_path(location, "gold", n)) is None for n in warehouse.GOLD_TABLES):
        gold_refresh(spark, raw_dir)
    gold = warehouse.Warehouse(spark, raw_dir, REF, location=location)
    return mart.publish_reports(spark, gold, location, REF, QUARTER)


# Streaming ------------------------------------------------------------------
def claims_stream_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the raw claim files into the silver claims folder, exactly once; returns it."""
    base = _location(spark, raw_dir, "stream/claims")
    return stream.claims_stream_clean(spark, f"{raw_dir}/{CLAIM_FILES}", f"{base}/silver_utilizacao", f"{base}/checkpoint")


def monthly_claims_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream claims into running totals per contract and event month; returns the totals."""
    base = _location(spark, raw_dir, "stream/monthly")
    members = _wh(spark, raw_dir)["silver_beneficiarios"]
    return stream.monthly_claims_stream(spark, f"{raw_dir}/{CLAIM_FILES}", members, f"{base}/totals", f"{base}/checkpoint")
