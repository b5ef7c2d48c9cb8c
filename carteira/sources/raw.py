"""Raw (bronze) extracts: one table per entity, every column read as text.

The cleansing jobs accept either the typed Parquet extracts or the all-text
bronze tables; types are never inferred, so ``0042`` or ``12.0`` keep their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column lists of the seven raw entities, in file order.
RAW_COLUMNS = {
    "operadoras": ("operadora_id", "operadora_nome"),
    "planos": ("plano_id", "operadora_id", "plano_nome", "segmentacao", "acomodacao",
               "coparticipacao", "preco_vida_mes"),
    "corretores": ("corretor_id", "corretor_nome", "regiao", "senioridade", "data_admissao"),
    "empresas": ("empresa_id", "empresa_nome", "setor", "porte", "uf", "data_inicio_relacionamento"),
    "contratos": ("contrato_id", "empresa_id", "plano_id", "corretor_id", "data_venda",
                  "vigencia_inicio", "vigencia_fim", "num_vidas", "valor_mensal", "status"),
    "beneficiarios": ("beneficiario_id", "contrato_id", "empresa_id", "sexo", "tipo_beneficiario",
                      "data_nascimento", "data_adesao", "data_cancelamento"),
    "utilizacao": ("evento_id", "beneficiario_id", "data_evento", "tipo_evento", "especialidade",
                   "valor_sinistro"),
}
ENTITIES = tuple(RAW_COLUMNS)


def text_schema(entity: str) -> T.StructType:
    """All-string schema of a raw entity."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[entity]])


def raw_path(raw_dir: str, entity: str, fmt: str = "parquet") -> str:
    """Location of an entity extract: ``<dir>/<entity>.parquet`` or a CSV folder ``<dir>/<entity>``."""
    base = raw_dir.rstrip("/")
    return f"{base}/{entity}.parquet" if fmt == "parquet" else f"{base}/{entity}"


def read_raw(spark: SparkSession, raw_dir: str, entity: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """Read one raw entity extract as delivered (Parquet, or CSV with a header).

    CSV columns are read as text with a declared schema; ``infer=True`` lets
    Spark infer types instead (then ``0042`` or ``12.0`` lose their text).
    """
    if entity not in RAW_COLUMNS:
        raise ValueError(f"unknown entity {entity!r}; expected one of {ENTITIES}")
    path = raw_path(raw_dir, entity, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("encoding", "UTF-8")
        if infer:
            return reader.option("inferSchema", True).csv(path)
        return reader.schema(text_schema(entity)).csv(path)
    raise ValueError(f"unsupported raw format {fmt!r}")


def as_text(df: DataFrame, entity: str) -> DataFrame:
    """Every raw column as a string: text byte-for-byte, numbers as plain digits, NULL kept."""
    return df.select([F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[entity]])


def bronze_ingest(spark: SparkSession, raw_dir: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Land one raw entity unchanged with a declared all-text schema, repeats and junk included."""
    return as_text(read_raw(spark, raw_dir, entity, fmt), entity)


# Reference SQL (DuckDB) of the bronze claims table and of the raw-layer row counts.
BRONZE_CLAIMS_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in RAW_COLUMNS["utilizacao"]) + \
    " FROM utilizacao"
RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, count(*) AS row_count FROM {e}" for e in RAW_COLUMNS)
