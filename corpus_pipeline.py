"""Prepare a corpus for training: from raw documents to packed token sequences in five stages.

Each stage takes what its predecessor kept. It is written to the shared checkpoint folder and read again before the
next one starts, so a stage never repeats earlier work and survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import contamination, langid, packing, pii, simhash
from carteira.llm.common import read_documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the others teach, with ``lang`` set to it; null and letterless texts go.

    Where no document names a language there is nothing to tell them by, and all texts with letters stay.
    """
    languages = langid.train(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select("text", F.struct("*").alias("row"))
    found = langid.predict(whole, languages, ["row"]).where(F.col("lang_pred") != langid.UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, null ids last, then the smallest text hash.

    Groups follow from the texts alone, so rows that share an id but not a text are judged each on its own, and several
    of them can stay. Of rows with the same id and text one stays.
    """
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    groups = (simhash.simhash_components(hashed.select(F.col("text_hash").alias("doc_id"), "text"))
              .groupBy(F.col("doc_id").alias("text_hash")).agg(F.min("component_id").alias("component")))
    first = hashed.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("row"))
    chosen = (first.join(groups, "text_hash").groupBy("component")
              .agg(F.min(F.struct("row", "text_hash")).alias("least"))
              .select(F.col("least.row.doc_id").alias("chosen_id"), F.col("least.text_hash").alias("chosen_hash")))
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_hash") == F.col("chosen_hash"))
    return hashed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in token sequences."""
    return packing.pack_documents(docs, packing.vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir)), STAGES, read_documents(spark, sf_dir))
