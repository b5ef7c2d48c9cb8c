"""Reports without a SQL statement, checked against brute-force pandas / NumPy versions at sf0.01."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from carteira.functions.tails import chi2_sf, t_two_sided
from carteira.plans import reports
from carteira.plans.reference import reference_sql
from carteira.sources.raw import ENTITIES

from .conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def features(spark):
    return reports.member_features(spark, data_dir(SF)).toPandas()


@pytest.fixture(scope="module")
def wide(spark):
    return reports.claims_wide(spark, data_dir(SF)).toPandas()


def _spearman(x, y):
    ok = x.notna() & y.notna()
    rx, ry = x[ok].astype(float).rank(), y[ok].astype(float).rank()
    n = int(ok.sum())
    rho = np.corrcoef(rx, ry)[0, 1]
    t = rho * math.sqrt((n - 2) / (1 - rho * rho))
    return n, rho, t_two_sided(t, n - 2)


def test_age_spearman(spark, features):
    got = {r["variavel"]: r for r in reports.age_spearman(spark, data_dir(SF)).collect()}
    for y in ("sinistros", "custo"):
        n, rho, p = _spearman(features["idade"], features[y].astype(float))
        assert got[y]["n"] == n and got[y]["rho"] == pytest.approx(rho, abs=1e-9)
        assert got[y]["p_valor"] == pytest.approx(p, rel=1e-6, abs=1e-12)


def test_er_admission_correlation(spark, wide):
    w = wide[wide["beneficiario_id"].notna()]
    x = w.groupby("beneficiario_id")["flag_ps_evitavel"].sum()
    y = (w["tipo_evento"] == "INTERNACAO").groupby(w["beneficiario_id"]).sum()
    n, rho, p = _spearman(x, y)
    got = reports.er_admission_correlation(spark, data_dir(SF)).first()
    assert got["n"] == n and got["rho"] == pytest.approx(rho, abs=1e-9)


def test_surgery_kruskal_wallis(spark, wide):
    s = wide[(wide["tipo_evento"] == "CIRURGIA") & wide["especialidade"].notna() & wide["valor_sinistro"].notna()]
    v = s["valor_sinistro"].astype(float)
    r = v.rank()
    n = len(v)
    h = 12 / (n * (n + 1)) * sum(g.sum() ** 2 / len(g) for _, g in r.groupby(s["especialidade"])) - 3 * (n + 1)
    ties = v.value_counts()
    h /= 1 - ((ties ** 3 - ties).sum()) / (n ** 3 - n)
    got = reports.surgery_kruskal_wallis(spark, data_dir(SF)).first()
    groups = s["especialidade"].nunique()
    assert got["n"] == n and got["grupos"] == groups and got["h"] == pytest.approx(h, rel=1e-9)
    assert got["p_valor"] == pytest.approx(chi2_sf(h, groups - 1), rel=1e-6, abs=1e-300)


def test_cohort_reports(spark, features, wide):
    clusters = reports.cluster_members(spark, data_dir(SF)).toPandas()
    named = reports.name_cohorts(spark, data_dir(SF)).toPandas()
    df = clusters.merge(features, on="beneficiario_id")
    means = df.groupby("cluster").agg(c=("custo", lambda s: s.astype(float).mean()), s=("sinistros", "mean"))

    def name(row):
        if row.c > 150_000:
            return "CRONICO RECORRENTE"
        if row.c > 50_000:
            return "AGUDO ISOLADO"
        if row.s > 3:
            return "AMBULATORIAL FREQUENTE"
        return "USO MINIMO"

    expected = {c: name(r) for c, r in means.iterrows()}
    assert all(expected[c] == k for c, k in zip(named["cluster"], named["coorte"]))
    df = named.merge(features, on="beneficiario_id")
    # composition: each cohort sums to 100 over non-NULL bands
    comp = reports.cohort_composition(spark, data_dir(SF)).toPandas()
    for coorte, g in comp.groupby("coorte"):
        assert g["pct"].sum() == pytest.approx(100.0)
        sub = df[(df["coorte"] == coorte) & df["faixa_etaria"].notna()]
        exp = sub["faixa_etaria"].value_counts(normalize=True) * 100
        for band, pct in zip(g["faixa_etaria"], g["pct"]):
            assert pct == pytest.approx(exp.get(band, 0.0))
    # profile shares
    prof = {r["coorte"]: r for r in reports.cohort_profile(spark, data_dir(SF)).collect()}
    total = df["custo"].astype(float).sum()
    for coorte, g in df.groupby("coorte"):
        assert prof[coorte]["membros"] == len(g)
        assert prof[coorte]["pct_custo"] == pytest.approx(g["custo"].astype(float).sum() / total * 100)
        assert prof[coorte]["ticket_medio"] == pytest.approx(g["ticket"].mean())
    # chi-square for each dimension
    chi = {r["dimensao"]: r for r in reports.cohort_chi_square(spark, data_dir(SF)).collect()}
    for dim in ("flag_coparticipacao", "setor", "porte", "faixa_etaria", "operadora_nome"):
        sub = df[df[dim].notna()]
        obs = pd.crosstab(sub["coorte"], sub[dim]).to_numpy().astype(float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
        if dof == 1:
            stat = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
        else:
            stat = ((obs - exp) ** 2 / exp).sum()
        assert chi[dim]["gl"] == dof and chi[dim]["qui2"] == pytest.approx(stat, rel=1e-9)
    # hospital share per cohort
    hosp = {r["coorte"]: r["pct_hospitalar"] for r in reports.cohort_hospital_share(spark, data_dir(SF)).collect()}
    w = wide.merge(named[["beneficiario_id", "coorte"]], on="beneficiario_id")
    for coorte, g in w.groupby("coorte"):
        v = g["valor_sinistro"].astype(float)
        assert hosp[coorte] == pytest.approx(v[g["grupo_evento"] == "HOSPITALAR"].sum() / v.sum() * 100)


def test_cluster_assignment_is_stable(spark, features):
    z = reports.log_standardize_features(spark, data_dir(SF)).toPandas().dropna()
    c = reports.cluster_members(spark, data_dir(SF)).toPandas().merge(z, on="beneficiario_id")
    pts = c[["z_sinistros", "z_ticket"]].to_numpy()
    lab = c["cluster"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3] and len(c) == len(z)
    centres = np.array([pts[lab == j].mean(axis=0) for j in range(4)])
    d = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    assert (d[np.arange(len(lab)), lab] <= best * (1 + 1e-6) + 1e-12).all()
    cost = best.sum()
    # ten plain Lloyd runs from random starts: ours is no worse than 1.02 x their best
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(10):
        cen = pts[rng.choice(len(pts), 4, replace=False)]
        for _ in range(100):
            a = ((pts[:, None, :] - cen[None]) ** 2).sum(axis=2).argmin(axis=1)
            cen = np.array([pts[a == j].mean(axis=0) if (a == j).any() else cen[j] for j in range(4)])
        runs.append(((pts[:, None, :] - cen[None]) ** 2).sum(axis=2).min(axis=1).sum())
    assert cost <= 1.02 * min(runs)


def test_permutation_reports_against_brute_force(spark, features):
    res = {r["dimensao"]: r for r in reports.screen_dimensions(spark, data_dir(SF)).collect()}
    rng = np.random.default_rng(9)
    for dim in ("porte", "sexo", "uf"):
        sub = features[features[dim].notna()]
        x = sub["custo"].astype(float).to_numpy()
        lab = pd.factorize(sub[dim])[0]
        sizes = np.bincount(lab)

        def stat(labels):
            means = np.bincount(labels, weights=x) / sizes
            return means.max() - means.min()

        obs = stat(lab)
        sims = np.array([stat(rng.permutation(lab)) for _ in range(4000)])
        assert res[dim]["estatistica"] == pytest.approx(obs)
        assert abs(res[dim]["p_valor"] - (sims >= obs).mean()) <= 0.035
        assert np.quantile(sims, 0.93) <= res[dim]["p95"] <= np.quantile(sims, 0.97)
    single = reports.permutation_test_cost(spark, data_dir(SF)).first()
    assert single["estatistica"] == pytest.approx(res["porte"]["estatistica"])


def test_approximate_reports(spark):
    costs = reports.member_cost(spark, data_dir(SF)).toPandas()["custo"].astype(float).sort_values().to_numpy()
    n = len(costs)
    for r in reports.member_cost_quantiles_approx(spark, data_dir(SF)).collect():
        lo = np.searchsorted(costs, r["valor"], side="left")
        hi = np.searchsorted(costs, r["valor"], side="right")
        target = r["probabilidade"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    con = duckdb.connect()
    for e in ENTITIES:
        con.execute(f"CREATE VIEW {e} AS SELECT * FROM read_parquet('{data_dir(SF)}/{e}.parquet')")
    exact = con.execute(reference_sql("fact_claims").replace(
        "SELECT * FROM fct_utilizacao",
        "SELECT e.empresa_id, strftime(CAST(strptime(CAST(f.sk_data_evento AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') AS m, "
        "count(DISTINCT b.beneficiario_id) AS n FROM fct_utilizacao f JOIN dim_empresa e ON f.sk_empresa = e.sk_empresa "
        "LEFT JOIN dim_beneficiario b ON f.sk_beneficiario = b.sk_beneficiario WHERE f.sk_data_evento IS NOT NULL "
        "GROUP BY 1, 2")).fetchall()
    exact = {(a, b): c for a, b, c in exact}
    approx = {(r["empresa_id"], r["ano_mes"]): r["membros"] for r in reports.distinct_claimants_approx(spark, data_dir(SF)).collect()}
    assert set(approx) == set(exact)
    good = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * v)
    assert good >= 0.95 * len(exact)


def test_post_coverage_split(spark):
    out = {r["status"]: r for r in reports.post_coverage_diagnosis(spark, data_dir(SF)).collect()}
    alloc = {r["classe"]: r for r in reports.claim_allocation(spark, data_dir(SF)).collect()}
    # every APOS claim is late; late claims whose contract lacks a start date are BORDA there
    assert out["TODOS"]["qtd"] >= alloc["APOS"]["qtd"]
    assert out["TODOS"]["qtd"] <= alloc["APOS"]["qtd"] + alloc["BORDA"]["qtd"]
    assert sum(r["qtd"] for s, r in out.items() if s != "TODOS") == out["TODOS"]["qtd"]
    assert 0 <= out["TODOS"]["pct_valor_outro_contrato"] <= 100
