"""The warehouse: raw -> silver -> gold, built once and published.

A :class:`Warehouse` resolves table names (``silver_<entity>`` and the nine
gold tables) to DataFrames, building each from its inputs on first use. With
a storage location, every table is published (written) when first built and
read back from storage, so later queries reuse it, its lineage is cut and a
lost executor never forces a rebuild from raw. Facts are built from the
*published* dimensions, so their surrogate keys match the stored ones.

Tables that the location already holds are opened if they were built for the
same reference date; a refresh publishes new versions of them. The snapshot is
stored by accounting month and the claim fact by event month, so a window opens
the files of its own months only. Without a location the tables stay lazy plans
(useful for tests and ad hoc work); results are the same.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira import DEFAULT_REF_DATE
from carteira.plans import dimensions as dims
from carteira.plans import facts
from carteira.plans.silver import CLEANERS
from carteira.sources import storage
from carteira.sources.raw import ENTITIES, read_raw

SILVER_TABLES = tuple(f"silver_{e}" for e in ENTITIES)
DIMENSION_TABLES = ("dim_data", "dim_empresa", "dim_plano", "dim_corretor", "dim_beneficiario", "dim_evento_saude")
FACT_TABLES = ("fct_contratos", "fct_utilizacao", "fct_mensal_contrato")
GOLD_TABLES = DIMENSION_TABLES + FACT_TABLES

# Contracts are few beside claims: sorted by their date key, row-group statistics let filters skip most of them.
PUBLISH_ORDER = {"fct_contratos": "sk_data_venda"}
# Column whose values have a folder each.
PARTITIONS = {"fct_utilizacao": facts.EVENT_MONTH, "fct_mensal_contrato": "sk_mes_competencia"}


class Warehouse(Mapping):
    """Lazily built, optionally published silver and gold tables of one raw extract.

    ``raw_tables`` may supply raw entity DataFrames directly (e.g. already in
    memory); other entities are read from ``raw_dir``.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, ref_date: str = DEFAULT_REF_DATE,
                 location: str | None = None, raw_format: str = "parquet",
                 calendar: tuple[str, str] = (dims.CALENDAR_START, dims.CALENDAR_END),
                 raw_tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_tables = dict(raw_tables or {})
        self.raw_dir = raw_dir
        self.ref_date = ref_date
        self.location = location
        self.raw_format = raw_format
        self.calendar = calendar
        self._tables: dict[str, DataFrame] = {}
        self.counts: dict[str, int] = {}
        self._lock = threading.RLock()
        self._building: dict[str, threading.Lock] = {}
        self._refreshed: set[str] = set()
        self._about: tuple[str, str] | None = None
        self._versions: dict[str, str | None] = {}
        self._claims_by_month: DataFrame | None = None

    # Mapping interface -------------------------------------------------
    def _name_lock(self, name: str) -> threading.Lock:
        with self._lock:
            return self._building.setdefault(name, threading.Lock())

    def _resolve(self, name: str, layer: str, build) -> DataFrame:
        """Build ``name`` once (one builder per name, even across threads), publish it, cache it.

        Locks follow the table dependencies (facts wait on dimensions, which
        wait on silver), so nested builds cannot deadlock.
        """
        with self._name_lock(name):
            with self._lock:
                if name in self._tables:
                    return self._tables[name]
            location, folder = self.location, layer
            if location and layer != "silver":
                date, stamp = self.about()
                # The stored model is that of one reference date; for another one, tables are built and not stored.
                location = location if date == self.ref_date or name in self._refreshed else None
                folder = f"derived/{stamp}" if layer == "derived" else layer
            path = location and storage.table_path(location, folder, name)
            version = storage.newest_version(self.spark, path) if path and name not in self._refreshed else None
            df = None if version else build()
            if location and not version:
                ordered = df.sortWithinPartitions(PUBLISH_ORDER[name]) if name in PUBLISH_ORDER else df
                version, count = storage.publish_version(ordered, path, PARTITIONS.get(name))
                with self._lock:
                    self.counts[name] = count
            if version:
                df = self._open(name, version)
            with self._lock:
                self._versions[name] = version
                if name == "fct_utilizacao":
                    self._claims_by_month, df = df, df.drop(facts.EVENT_MONTH)
                self._tables[name] = df
            return df

    def _open(self, name: str, version: str) -> DataFrame:
        """Scan a stored version; columns that name folders get their type and place back."""
        if name not in PARTITIONS:
            return storage.read_table(self.spark, version)
        schema = facts.STORED_FACTS[name]
        return self.spark.read.schema(schema).parquet(version).select(*[c.split()[0] for c in schema.split(", ")])

    def __getitem__(self, name: str) -> DataFrame:
        return self._resolve(name, self.layer(name), lambda: self._build(name))

    def claims_between(self, first: int, last: int) -> DataFrame:
        """Rows of the claim fact with an event date between two yyyyMMdd keys, from the files of those months."""
        columns = self["fct_utilizacao"].columns
        month, day = F.col(facts.EVENT_MONTH), F.col("sk_data_evento")
        return (self._claims_by_month.where(month.between(first // 100, last // 100) & day.between(first, last))
                .select(*columns))

    def register(self, database: str, names: tuple[str, ...]) -> None:
        """Show the stored versions of ``names`` in catalog namespace ``database``."""
        storage.register_tables(self.spark, database, self.location,
                                {n: (self._versions[n], self[n].columns) for n in names})

    def build(self, names: tuple[str, ...], workers: int = 6) -> None:
        """Build (and publish) ``names`` as concurrent Spark jobs.

        Every table is submitted at once; a table whose inputs are still being
        built waits on their per-table locks, so independent tables overlap and
        each table is still built exactly once. Tables depend only on tables
        of earlier layers (silver, then dimensions, then facts), so waits
        cannot form a cycle.
        """
        with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
            list(pool.map(self.__getitem__, names))

    def __iter__(self):
        return iter(SILVER_TABLES + GOLD_TABLES)

    def __len__(self) -> int:
        return len(SILVER_TABLES) + len(GOLD_TABLES)

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from the model (e.g. member features, cluster assignments), built once.

        With a location it is published under the ``derived`` layer, so every
        report of the session reads the same rows.
        """
        return self._resolve(name, "derived", build)

    @staticmethod
    def layer(name: str) -> str:
        return "silver" if name.startswith("silver_") else "gold"

    def raw(self, entity: str) -> DataFrame:
        if entity in self.raw_tables:
            return self.raw_tables[entity]
        return read_raw(self.spark, self.raw_dir, entity, self.raw_format)

    def about(self) -> tuple[str, str]:
        """Reference date of the stored gold tables, and a stamp that changes with every refresh."""
        with self._lock:
            if self._about is None:
                newest = storage.newest_version(self.spark, f"{self.location}/about")
                self._about = tuple(self.spark.read.parquet(newest).first()) if newest else self._note(self.ref_date)
            return self._about

    def _note(self, ref_date: str) -> tuple[str, str]:
        stamp = f"{time.time_ns():020d}"
        self.spark.createDataFrame([(ref_date, stamp)], "ref_date string, stamp string").coalesce(1).write.parquet(
            f"{self.location}/about/{stamp}")
        return ref_date, stamp

    # Builders ----------------------------------------------------------
    def _build(self, name: str) -> DataFrame:
        if name.startswith("silver_"):
            entity = name[len("silver_"):]
            return CLEANERS[entity](self.raw(entity))
        ref = self.ref_date
        if name == "dim_data":
            return dims.dim_calendar(self.spark, *self.calendar)
        if name == "dim_empresa":
            return dims.dim_employer(self["silver_empresas"])
        if name == "dim_plano":
            return dims.dim_plan(self["silver_planos"], self["silver_operadoras"])
        if name == "dim_corretor":
            return dims.dim_broker(self["silver_corretores"], ref)
        if name == "dim_beneficiario":
            return dims.dim_member(self["silver_beneficiarios"], ref)
        if name == "dim_evento_saude":
            return dims.dim_event(self["silver_utilizacao"])
        if name == "fct_contratos":
            return facts.fact_contracts(self["silver_contratos"], self["dim_empresa"], self["dim_plano"],
                                        self["dim_corretor"])
        if name == "fct_utilizacao":
            return facts.fact_claims(self["silver_utilizacao"], self["silver_beneficiarios"],
                                     self["silver_contratos"], self["dim_beneficiario"], self["dim_empresa"],
                                     self["dim_plano"], self["dim_evento_saude"]).withColumn(
                facts.EVENT_MONTH, F.floor(F.col("sk_data_evento") / 100).cast("int"))
        if name == "fct_mensal_contrato":
            return facts.fact_contract_month(self["silver_contratos"], self["silver_beneficiarios"],
                                             self["silver_utilizacao"], self["dim_empresa"],
                                             self["dim_plano"], self["dim_corretor"])
        raise KeyError(name)

    # Refresh -----------------------------------------------------------
    def refresh(self, names: tuple[str, ...]) -> list[tuple[str, int]]:
        """Rebuild and publish ``names`` in order; return (table_name, rows written).

        Tables derived before are not used again. Refreshed gold tables set the location's reference date.
        """
        if not self.location:
            raise ValueError("a refresh needs a storage location")
        with self._lock:
            for n in names:
                self._tables.pop(n, None)
            self._refreshed.update(names)
        self.build(names)
        date = self.ref_date if set(names) & set(GOLD_TABLES) else self.about()[0]
        with self._lock:
            self._about = self._note(date)
            for n in set(self._tables) - {*SILVER_TABLES, *GOLD_TABLES}:
                del self._tables[n]
        return [(n, self.counts[n]) for n in names]


_SESSION_WAREHOUSES: dict[tuple, Warehouse] = {}


def session_location(spark: SparkSession, raw_dir: str, ref_date: str, state: str = "") -> str:
    """Per-application folder for the tables published from one state of the raw files."""
    digest = hashlib.sha1(f"{raw_dir.rstrip('/')}|{ref_date}|{state}".encode()).hexdigest()[:12]
    return f"{storage.shared_location(spark)}/carteira/{spark.sparkContext.applicationId}/{digest}"


def warehouse_for(spark: SparkSession, raw_dir: str, ref_date: str = DEFAULT_REF_DATE) -> Warehouse:
    """The session's shared warehouse for one raw folder and reference date.

    Tables are published under the cluster's checkpoint folder on first use
    and reused by every later query of the same application, for as long as
    the raw files keep their names, sizes and times; changed files start anew.
    """
    state = storage.files_state(spark, [f"{raw_dir.rstrip('/')}/{e}.parquet" for e in ENTITIES])
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), ref_date, state)
    wh = _SESSION_WAREHOUSES.get(key)
    if wh is None:
        wh = Warehouse(spark, raw_dir, ref_date, location=session_location(spark, raw_dir, ref_date, state))
        _SESSION_WAREHOUSES[key] = wh
    return wh


SILVER_DATABASE, GOLD_DATABASE = "carteira_silver", "carteira_gold"


def silver_refresh(spark: SparkSession, raw_dir: str, location: str, raw_format: str = "parquet",
                   database: str = SILVER_DATABASE) -> DataFrame:
    """Clean all seven raw entities, publish each silver table and return (table_name, row_count).

    The tables are also registered in catalog namespace ``database`` (created if absent).
    """
    wh = Warehouse(spark, raw_dir, location=location, raw_format=raw_format)
    counts = wh.refresh(SILVER_TABLES)
    wh.register(database, SILVER_TABLES)
    return storage.audit_frame(spark, counts)


def gold_refresh(spark: SparkSession, raw_dir: str, location: str, ref_date: str = DEFAULT_REF_DATE,
                 raw_format: str = "parquet", database: str = GOLD_DATABASE) -> DataFrame:
    """Build and publish the nine gold tables from the published silver tables; return the audit.

    The gold tables are registered in catalog namespace ``database``, created if absent.
    """
    wh = Warehouse(spark, raw_dir, ref_date, location=location, raw_format=raw_format)
    for name in SILVER_TABLES:  # read the published silver tables; never re-clean here
        wh._tables[name] = storage.read_layer(spark, location, "silver", name)
    counts = wh.refresh(GOLD_TABLES)
    wh.register(database, GOLD_TABLES)
    return storage.audit_frame(spark, counts)


def warehouse_refresh(spark: SparkSession, raw_dir: str, location: str, ref_date: str = DEFAULT_REF_DATE,
                      raw_format: str = "parquet") -> DataFrame:
    """Full rebuild: every silver table is published before any gold table is touched.

    If the silver stage raises, gold is left as it was. Each table gets a new
    version, so readers never meet half a table, and a run stopped at any point and started again ends with the
    same tables and audit as an uninterrupted run.
    """
    wh = Warehouse(spark, raw_dir, ref_date, location=location, raw_format=raw_format)
    silver_counts = wh.refresh(SILVER_TABLES)
    wh.register(SILVER_DATABASE, SILVER_TABLES)
    gold_counts = wh.refresh(GOLD_TABLES)
    wh.register(GOLD_DATABASE, GOLD_TABLES)
    rows = [("silver", n, c) for n, c in silver_counts] + [("gold", n, c) for n, c in gold_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
