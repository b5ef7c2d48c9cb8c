"""Reference SQL (DuckDB) for the queries whose result plain SQL can state.

Each entry is one statement over the seven raw tables registered as views
under their own names: the silver, dimension and fact definitions (and the
intermediate reports a query builds on) become common table expressions,
followed by the query itself. Tests run it in DuckDB and compare with the
Spark job; it is a check of the jobs, not an execution path.
"""

from __future__ import annotations

from carteira import DEFAULT_REF_DATE
from carteira.plans import actuarial as A
from carteira.plans import commercial as CM
from carteira.plans import concentration as CC
from carteira.plans import exposure as E
from carteira.plans import quality as Q
from carteira.plans import records as R
from carteira.plans import segmentation as S
from carteira.plans import utilization as U
from carteira.plans.warehouse import GOLD_TABLES, SILVER_TABLES
from carteira.sources.raw import BRONZE_CLAIMS_SQL, RAW_ROW_COUNTS_SQL
from carteira.streaming.claims import MONTHLY_CLAIMS_STREAM_SQL
from carteira.plans.dimensions import DIMENSIONS_SQL
from carteira.plans.facts import FACTS_SQL
from carteira.plans.silver import SILVER_SQL

# Named intermediate results, in dependency order.
_STEPS = {
    "employer_loss_ratio": A.EMPLOYER_LOSS_RATIO_SQL,
    "loss_ratio_risk_bands": A.LOSS_RATIO_RISK_BANDS_SQL,
    "plan_sales": CM.PLAN_SALES_SQL,
    "employer_premium": CM.EMPLOYER_PREMIUM_SQL,
    "contracts_in_force": CM.CONTRACTS_IN_FORCE_SQL,
    "broker_totals": CM.BROKER_TOTALS_SQL,
    "broker_performance_index": CM.BROKER_PERFORMANCE_INDEX_SQL,
    "expiring_contracts": CM.EXPIRING_CONTRACTS_SQL,
    "claims_with_member": CC.CLAIMS_WITH_MEMBER_SQL,
    "member_cost": CC.MEMBER_COST_SQL,
    "lorenz_curve": CC.LORENZ_CURVE_SQL,
    "high_cost_claim_flags": CC.HIGH_COST_CLAIM_FLAGS_SQL,
    "claims_wide": U.CLAIMS_WIDE_SQL,
    "member_features": S.MEMBER_FEATURES_SQL,
}


def _audit_sql(tables: tuple[str, ...], layer: str | None) -> str:
    prefix = f"'{layer}' AS layer, " if layer else ""
    return " UNION ALL ".join(f"SELECT {prefix}'{t}' AS table_name, count(*) AS row_count FROM {t}" for t in tables)

# Final statements of the queries that are not intermediate steps.
_FINAL = {
    "portfolio_risk_summary": A.PORTFOLIO_RISK_SUMMARY_SQL,
    "pmpm_trend": A.PMPM_TREND_SQL,
    "loss_ratio_by_employer_month": A.LOSS_RATIO_BY_EMPLOYER_MONTH_SQL,
    "claim_allocation": A.CLAIM_ALLOCATION_SQL,
    "claims_without_exposure": A.CLAIMS_WITHOUT_EXPOSURE_SQL,
    "technical_loss_ranking": A.TECHNICAL_LOSS_RANKING_SQL,
    "post_coverage_diagnosis": A.POST_COVERAGE_DIAGNOSIS_SQL,
    "earned_vs_annualized_premium": A.EARNED_VS_ANNUALIZED_PREMIUM_SQL,
    "loss_ratio_by_segment": A.LOSS_RATIO_BY_SEGMENT_SQL,
    "top_plans": CM.TOP_PLANS_SQL,
    "broker_renewal_rate": CM.BROKER_RENEWAL_RATE_SQL,
    "top_account_share": CM.TOP_ACCOUNT_SHARE_SQL,
    "broker_index_diagnostics": CM.BROKER_INDEX_DIAGNOSTICS_SQL,
    "value_at_risk": CM.VALUE_AT_RISK_SQL,
    "sales_share": CM.SALES_SHARE_SQL,
    "premium_by_segment": CM.PREMIUM_BY_SEGMENT_SQL,
    "upcoming_renewals": CM.UPCOMING_RENEWALS_SQL,
    "sales_share_by_segmentation": CM.SALES_SHARE_BY_SEGMENTATION_SQL,
    "premium_by_sector": CM.PREMIUM_BY_SECTOR_SQL,
    "top_cost_share": CC.TOP_COST_SHARE_SQL,
    "member_cost_gini": CC.MEMBER_COST_GINI_SQL,
    "population_for_half_cost": CC.POPULATION_FOR_HALF_COST_SQL,
    "frequency_severity": CC.FREQUENCY_SEVERITY_SQL,
    "age_histogram_by_group": CC.AGE_HISTOGRAM_BY_GROUP_SQL,
    "median_age_by_group": CC.MEDIAN_AGE_BY_GROUP_SQL,
    "cost_mix_by_event_type": CC.COST_MIX_BY_EVENT_TYPE_SQL,
    "cost_mix_gap_by_specialty": CC.COST_MIX_GAP_BY_SPECIALTY_SQL,
    "member_cost_distribution": CC.MEMBER_COST_DISTRIBUTION_SQL,
    "high_cost_cost_mix": CC.HIGH_COST_COST_MIX_SQL,
    "er_admission_cascade": U.ER_ADMISSION_CASCADE_SQL,
    "cost_by_event_type": U.COST_BY_EVENT_TYPE_SQL,
    "cost_by_specialty": U.COST_BY_SPECIALTY_SQL,
    "event_group_savings": U.EVENT_GROUP_SAVINGS_SQL,
    "er_summary": U.ER_SUMMARY_SQL,
    "er_by_specialty": U.ER_BY_SPECIALTY_SQL,
    "er_recurrence": U.ER_RECURRENCE_SQL,
    "flag_dependency_check": U.FLAG_DEPENDENCY_CHECK_SQL,
    "data_quality_audit": Q.DATA_QUALITY_AUDIT_SQL,
    "log_standardize_features": S.LOG_STANDARDIZE_FEATURES_SQL,
    "member_exposure_rates": E.MEMBER_EXPOSURE_RATES_SQL,
    "claims_seasonality": E.CLAIMS_SEASONALITY_SQL,
    "relink_claims_to_contracts": R.RELINK_CLAIMS_TO_CONTRACTS_SQL,
    "monthly_claims_stream": MONTHLY_CLAIMS_STREAM_SQL,
    "bronze_ingest": BRONZE_CLAIMS_SQL,
    "row_count_audit": RAW_ROW_COUNTS_SQL,
    "silver_refresh": _audit_sql(SILVER_TABLES, None),
    "gold_refresh": _audit_sql(GOLD_TABLES, None),
    "warehouse_refresh": _audit_sql(SILVER_TABLES, "silver") + " UNION ALL " + _audit_sql(GOLD_TABLES, "gold"),
}

# Query name -> the table (CTE) it returns, for queries that return a model table.
_TABLES = {
    "clean_insurers": "silver_operadoras", "clean_plans": "silver_planos", "clean_brokers": "silver_corretores",
    "clean_employers": "silver_empresas", "clean_contracts": "silver_contratos",
    "clean_members": "silver_beneficiarios", "clean_claims": "silver_utilizacao",
    "dim_employer": "dim_empresa", "dim_plan": "dim_plano", "dim_broker": "dim_corretor",
    "dim_member": "dim_beneficiario", "dim_event": "dim_evento_saude",
    "fact_contracts": "fct_contratos", "fact_claims": "fct_utilizacao", "fact_contract_month": "fct_mensal_contrato",
    "claims_stream_clean": "silver_utilizacao",
    **{name: name for name in _STEPS},
}


def _with_clause(ref_date: str) -> str:
    parts = {**SILVER_SQL, **DIMENSIONS_SQL, **FACTS_SQL, **_STEPS}
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in parts.items())
    return "WITH " + body.replace("{ref}", ref_date)


def reference_sql(query: str, ref_date: str = DEFAULT_REF_DATE) -> str:
    """The DuckDB statement stating the result of ``query``."""
    head = _with_clause(ref_date)
    if query in _TABLES:
        return f"{head}\nSELECT * FROM {_TABLES[query]}"
    final = _FINAL[query].replace("{ref}", ref_date).strip()
    if final.upper().startswith("WITH "):
        return f"{head},\n{final[5:]}"
    return f"{head}\n{final}"


REFERENCE_QUERIES = tuple(sorted(set(_TABLES) | set(_FINAL)))
