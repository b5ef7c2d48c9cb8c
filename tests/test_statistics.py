"""Statistics operators against hand-computed values and brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from carteira.functions.tails import chi2_sf, t_two_sided
from carteira.operators.ordering import average_ranks, exact_quantiles, number_rows
from carteira.operators.stats import chi_square, kruskal_wallis, spearman
from carteira.plans import concentration as CC
from carteira.plans import commercial as CM


def test_tails():
    assert chi2_sf(0.446429, 1) == pytest.approx(0.504036, abs=1e-6)
    assert chi2_sf(6.330435, 2) == pytest.approx(0.042205, abs=1e-6)
    assert t_two_sided(2.0, 10) == pytest.approx(0.073388, abs=1e-6)


def test_average_rank_percentiles(spark):
    totals = spark.createDataFrame([(1, 12, 1.0, 1, 1, 0), (2, 12, 2.0, 2, 2, 0), (3, 12, 2.0, 2, 2, 0),
                                    (4, 12, 5.0, 5, 5, 0), (5, 0, 9.0, 9, 9, 0)],
                                   "corretor_id long, meses_de_casa int, premio double, contratos long, "
                                   "vidas long, cancelados long")
    rows = {r["corretor_id"]: r["indice"] for r in CM.broker_performance_index(totals).collect()}
    assert rows[1] == pytest.approx(25.0) and rows[2] == pytest.approx(62.5) and rows[4] == pytest.approx(100.0)
    assert rows[5] is None  # zero tenure is not ranked


def test_gini_and_quantiles(spark):
    costs = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 5.0)], "beneficiario_id long, custo double")
    assert CC.member_cost_gini(costs).first()["gini"] == pytest.approx(0.3)
    q = {r["prob"]: r["quantile"] for r in exact_quantiles(costs, "custo", [0.5, 0.9, 0.95]).collect()}
    assert q[0.5] == pytest.approx(2.0) and q[0.9] == pytest.approx(4.1) and q[0.95] == pytest.approx(4.55)


def test_number_rows_matches_a_sort(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 2000)  # many ties, one heavy value
    vals[:700] = 7
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(2000), "v": vals}))
    out = number_rows(df, ["v", "k"], "pos", running_sum="v", running_name="cum", partitions=6).toPandas()
    out = out.sort_values("pos")
    expected = pd.DataFrame({"k": np.arange(2000), "v": vals}).sort_values(["v", "k"])
    assert out["pos"].tolist() == list(range(1, 2001))
    assert out["k"].tolist() == expected["k"].tolist()
    assert out["cum"].tolist() == expected["v"].cumsum().tolist()


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,), (None,)], "x double")
    got = sorted((r["x"], r["r"]) for r in average_ranks(df, "x", "r").collect() if r["x"] is not None)
    assert got == [(1.0, 1.0), (2.0, 2.5), (2.0, 2.5), (5.0, 4.0)]


def test_spearman(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 7), (4, 8), (5, 7)], "a int, b int")
    row = spearman(df, "a", "b").first()
    assert row["n"] == 5 and row["rho"] == pytest.approx(0.820783, abs=1e-6)


def test_spearman_constant_side_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    assert spearman(df, "a", "b").first()["rho"] is None


def test_kruskal_wallis(spark):
    rows = [(g, float(v)) for g, vs in (("a", (1, 2, 2)), ("b", (2, 5, 7)), ("c", (7, 8, 9))) for v in vs]
    out = kruskal_wallis(spark.createDataFrame(rows, "g string, v double"), "g", "v").first()
    assert out["h"] == pytest.approx(6.330435, abs=1e-6) and out["p_valor"] == pytest.approx(0.042205, abs=1e-6)


def test_chi_square_yates_and_plain(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 20 + [("y", "p")] * 30 + [("y", "q")] * 40
    out = chi_square(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    assert out["gl"] == 1 and out["qui2"] == pytest.approx(0.446429, abs=1e-6)
    assert out["p_valor"] == pytest.approx(0.504036, abs=1e-6)
    # 2 x 3 with an empty cell: plain statistic over all cells
    rows3 = [("x", "p")] * 5 + [("x", "q")] * 5 + [("y", "p")] * 5 + [("y", "r")] * 5
    obs = np.array([[5, 5, 0], [5, 0, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    want = ((obs - exp) ** 2 / exp).sum()
    out3 = chi_square(spark.createDataFrame(rows3, "a string, b string"), "a", "b").first()
    assert out3["gl"] == 2 and out3["qui2"] == pytest.approx(want)
