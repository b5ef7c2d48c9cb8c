"""Shared folders, published tables and changed raw files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from carteira.operators.ordering import number_rows
from carteira.plans.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse, warehouse_for, warehouse_refresh

from .conftest import data_dir
from .fixtures import raw_tables


@pytest.fixture
def raw_copy(tmp_path):
    """Contents alone are copied: the sample files may be read-only."""
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in os.listdir(data_dir("sf0.001")):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), name), folder / name)
    return folder


def test_numbering_is_gapless_through_a_write(spark, tmp_path):
    rows = spark.range(50_000).withColumn("value", F.col("id") % 7)
    number_rows(rows, ["value"], "nth").write.parquet(str(tmp_path / "numbered"))
    found = spark.read.parquet(str(tmp_path / "numbered")).agg(
        F.min("nth"), F.max("nth"), F.countDistinct("nth")).first()
    assert tuple(found) == (1, 50_000, 50_000)


def test_changed_raw_files_give_new_tables(spark, raw_copy):
    before = warehouse_for(spark, str(raw_copy))["silver_operadoras"].count()
    path = str(raw_copy / "operadoras.parquet")
    more = spark.read.parquet(path).limit(1).withColumn("operadora_id", F.lit(999).cast("long"))
    more.toPandas().to_parquet(raw_copy / "more.parquet")
    spark.read.parquet(path).unionByName(spark.read.parquet(str(raw_copy / "more.parquet"))).toPandas().to_parquet(path)
    assert warehouse_for(spark, str(raw_copy))["silver_operadoras"].count() == before + 1


def test_published_tables_are_opened_without_raw_files(spark, raw_copy, tmp_path):
    location = str(tmp_path / "warehouse")
    warehouse_refresh(spark, str(raw_copy), location)
    opened = Warehouse(spark, str(tmp_path / "no-such-folder"), location=location)
    assert opened["fct_utilizacao"].count() > 0
    assert opened.counts == {}


def test_stored_tables_serve_one_reference_date_and_one_refresh(spark, tmp_path):
    raw, location = raw_tables(spark), str(tmp_path / "warehouse")
    first = Warehouse(spark, "", "2025-06-30", location, raw_tables=raw)
    first.refresh(SILVER_TABLES + GOLD_TABLES)
    ages = lambda wh: [r[0] for r in wh["dim_beneficiario"].orderBy("beneficiario_id").select("idade").collect()]
    assert ages(Warehouse(spark, "", "2035-06-30", location, raw_tables=raw)) == [a and a + 10 for a in ages(first)]
    members = lambda wh: wh.derived("members", lambda: wh["dim_beneficiario"].groupBy().count()).first()[0]
    assert members(first) == members(Warehouse(spark, "", "2025-06-30", location)) == 4
    fewer = {**raw, "beneficiarios": raw["beneficiarios"].where("beneficiario_id < 102")}
    again = Warehouse(spark, "", "2025-06-30", location, raw_tables=fewer)
    again.refresh(SILVER_TABLES + GOLD_TABLES)
    assert members(again) == members(Warehouse(spark, "", "2025-06-30", location)) == 2


def test_readers_keep_a_whole_table_through_a_refresh(spark, tmp_path):
    raw, location = raw_tables(spark), str(tmp_path / "warehouse")
    names = SILVER_TABLES + GOLD_TABLES
    Warehouse(spark, "", "2025-06-30", location, raw_tables=raw).refresh(names)
    reader = Warehouse(spark, "", "2025-06-30", location)
    before = {n: reader[n].count() for n in names}
    nothing = {n: t.limit(0) for n, t in raw.items()}
    emptied = Warehouse(spark, "", "2025-06-30", location, raw_tables=nothing)
    emptied.refresh(names)
    assert {n: reader[n].count() for n in names} == before and before["fct_utilizacao"] > 0
    again = Warehouse(spark, "", "2025-06-30", location)
    assert {n for n in names if again[n].count()} == {"dim_data"}
    assert all(again[n].schema.simpleString() == reader[n].schema.simpleString() for n in GOLD_TABLES)
    unfinished = tmp_path / "warehouse" / "gold" / "dim_data" / "99999999999999999999-stopped"
    unfinished.mkdir()
    assert Warehouse(spark, "", "2025-06-30", location)["dim_data"].count() == before["dim_data"]
