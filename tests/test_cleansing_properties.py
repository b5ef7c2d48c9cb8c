"""Property tests: values rendered in any accepted text style parse back to the same value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carteira.functions import cleansing as C


def _br(value: Decimal, prefix: str) -> str:
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    return f"{prefix}{sign}{'.'.join(groups)},{cents}"


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)
styles = st.sampled_from(["R$ ", "R$", "", "plain"])
dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))
date_styles = st.sampled_from(["%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y"])
ids = st.integers(min_value=0, max_value=2**62)
id_styles = st.sampled_from(["{}", "{:08d}", "#{}", " {} "])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(money, styles), min_size=1, max_size=200))
def test_money_round_trip(spark, cases):
    texts = [(f"{v:.2f}" if s == "plain" else _br(v, s), v) for v, s in cases]
    df = spark.createDataFrame(texts, "t string, v decimal(18,2)")
    bad = df.where(~C.parse_money("t").eqNullSafe(F.col("v"))).collect()
    assert not bad


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(dates, date_styles), min_size=1, max_size=200))
def test_date_round_trip(spark, cases):
    df = spark.createDataFrame([(d.strftime(f), d) for d, f in cases if d.year >= 1000], "t string, d date")
    assert not df.where(~C.parse_date("t").eqNullSafe(F.col("d"))).collect()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, id_styles), min_size=1, max_size=200))
def test_id_round_trip(spark, cases):
    df = spark.createDataFrame([(f.format(i), i) for i, f in cases], "t string, i long")
    assert not df.where(~C.parse_id("t").eqNullSafe(F.col("i"))).collect()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="aAáÁàÀâÂãÃäÄçÇéÉêÊíÍóÓôÔõÕúÚüÜ xyz", max_size=12), min_size=1, max_size=100))
def test_fold_is_idempotent_and_plain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.fold_text("t").alias("f"))
    rows = df.select("f", C.fold_text("f").alias("g")).collect()
    for r in rows:
        assert r["f"] == r["g"]
        assert not set(r["f"]) & set(C.FOLD_ACCENTED)
        assert r["f"] == r["f"].strip() and r["f"] == r["f"].upper()
