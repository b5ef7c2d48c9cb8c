"""Raw sources: CSV extracts clean to the same silver tables as Parquet extracts; bronze keeps text."""

from __future__ import annotations

from carteira.plans.warehouse import SILVER_TABLES, Warehouse
from carteira.sources import raw, storage

from .conftest import data_dir, same_rows


def test_csv_extracts_match_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    for entity in raw.ENTITIES:
        (raw.bronze_ingest(spark, folder, entity).write.mode("overwrite")
         .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / entity)))
    from_parquet = Warehouse(spark, folder)
    from_csv = Warehouse(spark, str(tmp_path), raw_format="csv")
    for name in SILVER_TABLES:
        ok, why = same_rows([tuple(r) for r in from_csv[name].collect()],
                            [tuple(r) for r in from_parquet[name].collect()])
        assert ok, f"{name}: {why}"


def test_bronze_keeps_every_row_as_text(spark):
    folder = data_dir("sf0.001")
    bronze = raw.bronze_ingest(spark, folder, "utilizacao")
    source = raw.read_raw(spark, folder, "utilizacao")
    assert all(t == "string" for _, t in bronze.dtypes)
    assert bronze.count() == source.count()
    assert bronze.exceptAll(raw.as_text(source, "utilizacao")).count() == 0


def test_row_count_audit_counts_repeats_and_empty_tables(spark):
    full = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    empty = spark.createDataFrame([], "a int")
    got = {r[0]: r[1] for r in storage.row_count_audit({"cheia": full, "vazia": empty}).collect()}
    assert got == {"cheia": 3, "vazia": 0}
