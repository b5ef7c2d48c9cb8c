"""Golden cases of the cleansing and derivation rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carteira.functions import cleansing as C
from carteira.functions import domain as D


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_dates_first_strict_match(spark):
    got = _one(spark, ["2025-06-30", "30-06-2025", "30/06/2025", "31/02/2025", "1/2/2025",
                       "2025-06-30 10:00:00", "", None, "n/d", "2024-13-01", "00/00/0000"], C.parse_date)
    want = [dt.date(2025, 6, 30)] * 3 + [None] * 8
    assert got == want


def test_fold_text(spark):
    assert _one(spark, [" São Paulo ", "a  b", "Ç", None], C.fold_text) == ["SAO PAULO", "A  B", "C", None]


def test_ids_keep_digits_only(spark):
    assert _one(spark, ["#0042", "12.0", "-7", "abc", " 123 ", "", None], C.parse_id) == [42, 120, 7, None, 123, None, None]


def test_money(spark):
    got = _one(spark, ["R$ 1.234,56", "R$1.234,56", "1234,56", "1234.56", "1.234", "1,234.56", "1.234.567",
                       "R$ ", "-", "N/A", "", "-12,30", "1.235"], C.parse_money)
    want = [Decimal("1234.56")] * 4 + [Decimal("1.23"), Decimal("1.23"), None, None, None, None, None,
                                       Decimal("-12.30"), Decimal("1.24")]
    assert got == want


def test_sex_recoding(spark):
    assert _one(spark, [" feminino", "m", "outro", "MASCULINO ", None], C.recode_sex) == ["F", "M", "OUTRO", "M", None]


def test_state_codes_after_folding(spark):
    got = _one(spark, ["Pará", "Paraná", "sp", "Atlantis", " são paulo", None], lambda c: C.recode_state(C.fold_text(c)))
    assert got == ["PA", "PR", "SP", "ATLANTIS", "SP", None]


def test_tenure_months(spark):
    got = _one(spark, [dt.date(2025, 5, 31), dt.date(2025, 6, 15), None],
               lambda c: D.whole_months_between(F.lit("2025-06-30").cast("date"), c), "d date")
    assert got == [1, 0, None]


def test_age_bands(spark):
    got = _one(spark, [18, 19, 58, 59, -1, None], D.age_band, "a int")
    assert got == ["0-18", "19-23", "54-58", "59+", "0-18", "59+"]


def test_event_group_and_avoidable_flag(spark):
    df = spark.createDataFrame([("PRONTO-SOCORRO", "PEDIATRIA"), ("PRONTO-SOCORRO", "ONCOLOGIA"), ("EXAME", None),
                                (None, "PEDIATRIA"), ("CIRURGIA", "ORTOPEDIA"), ("TERAPIA", "NUTRICAO")],
                               "t string, e string")
    rows = df.select(D.event_group("t"), D.avoidable_er("t", "e")).collect()
    assert [tuple(r) for r in rows] == [("URGENCIA", True), ("URGENCIA", False), ("DIAGNOSTICO", False),
                                        ("ELETIVO", False), ("HOSPITALAR", False), ("ELETIVO", False)]


def test_short_code(spark):
    got = _one(spark, ["EMPRESA 6UX LTDA", "EMPRESA 16WM3 LTDA - UNIDADE", "OUTRA SA", None], D.short_code)
    assert got == ["6UX", "16WM3", None, None]
