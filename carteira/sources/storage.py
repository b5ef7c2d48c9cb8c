"""Publishing, reading and auditing stored tables.

Warehouse tables are stored as ``<location>/<layer>/<name>/<version>``. Every
publish writes a new version, and readers open the newest one that is complete,
so they find the old table or the new one, whole. Versions that a stopped run
left unfinished are never opened. Earlier versions stay for readers that still
use them, until they are removed by hand.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_location(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; where none is named, one in the warehouse folder is set."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files under ``paths``, listed by the file system without a Spark job."""
    files = []
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()


def table_path(location: str, layer: str, name: str) -> str:
    return f"{location.rstrip('/')}/{layer}/{name}"


def publish_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Replace the table at ``path`` with ``df`` and return the number of rows written.

    Rows are counted while writing (an observed metric), so the data is not
    read a second time.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def publish_version(df: DataFrame, table: str, partition_by: str | None = None) -> tuple[str, int]:
    """Write ``df`` as the newest version of folder ``table``; returns the version's path and the rows written.

    With ``partition_by``, each value of that column gets its own folder, whose rows are sorted by the first other column.
    """
    path = f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if not partition_by:
        return path, publish_table(df, path)
    order = [partition_by, *[c for c in df.columns if c != partition_by][:1]]
    rows = publish_table(df.hint("rebalance", partition_by).sortWithinPartitions(*order), path, (partition_by,))
    if not rows:  # an empty table has no folders, so one empty file keeps its columns
        df.limit(0).coalesce(1).write.mode("append").parquet(path)
    return path, rows


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table."""
    return spark.read.parquet(path)


def published(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of folder ``table``, or None."""
    newest = newest_version(spark, table)
    return read_table(spark, newest) if newest else None


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The last subfolder by name that a completed write left in ``folder``, or None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [str(f.getPath()) for f in files.listStatus(place)] if files.exists(place) else []
    done = lambda path: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))
    return next(filter(done, sorted(found, reverse=True)), None)


def read_layer(spark: SparkSession, location: str, layer: str, name: str) -> DataFrame:
    """Scan the newest complete version of a stored table by layer and name."""
    table = published(spark, table_path(location, layer, name))
    if table is None:
        raise FileNotFoundError(f"no complete table {name} in layer {layer} of {location}")
    return table


def audit_frame(spark: SparkSession, counts: list[tuple[str, int]], layer: str | None = None) -> DataFrame:
    """A (layer?, table_name, row_count) frame from counts gathered while publishing."""
    if layer is None:
        return spark.createDataFrame(counts, "table_name string, row_count bigint")
    return spark.createDataFrame([(layer, n, c) for n, c in counts],
                                 "layer string, table_name string, row_count bigint")


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated rows counted every time.

    The counts are one distributed union of per-table counts; empty tables give 0.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("_one"))
        .groupBy("table_name").agg(F.count("_one").cast("bigint").alias("row_count"))
        .unionByName(
            df.sparkSession.createDataFrame([(name, 0)], "table_name string, row_count bigint")
        )
        .groupBy("table_name").agg(F.max("row_count").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def register_tables(spark: SparkSession, database: str, location: str, tables: dict[str, tuple[str, list[str]]]) -> None:
    """Let catalog namespace ``database`` (created if absent) show ``tables``: name -> stored version and its columns.

    Each name is a view of the files of one version, replaced in one step for its readers.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/catalog/{database}'")
    views = {t.name for t in spark.catalog.listTables(database) if t.tableType == "VIEW"}
    for name, (path, columns) in tables.items():
        if name not in views:  # a table of this name would block the view; its files stay
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {', '.join(columns)} FROM parquet.`{path}`")


def point_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Let catalog table ``name`` show the files at ``path``: one step for readers of an existing table."""
    if spark.catalog.tableExists(f"`{database}`.`{name}`"):
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
