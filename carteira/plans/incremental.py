"""A standing warehouse that takes in deliveries of claims and rewrites only the months they touch.

Clean claims, the claim fact and the contract x month snapshot are stored by month; a delivery replaces the months it
changes in all of them at once. One that was stopped is simply added again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions import domain as D
from carteira.functions.cleansing import parse_date
from carteira.operators.ordering import number_rows
from carteira.plans import dimensions, facts
from carteira.plans.silver import claims_columns
from carteira.sources import storage
from carteira.sources.monthly import MonthlyTables

CLAIMS, FACT, SNAPSHOT, EVENTS = "silver_utilizacao", "fct_utilizacao", "fct_mensal_contrato", "dim_evento_saude"


def month_of(day: str) -> Column:
    """yyyyMM of a date, or of a yyyyMMdd number."""
    return F.floor((F.col(day) if day.startswith("sk_") else D.date_key(day)) / 100).cast("int")


class StandingWarehouse:
    """Claims by month beside the other tables of ``model``, which are complete and do not change with deliveries."""

    def __init__(self, spark: SparkSession, model: Mapping[str, DataFrame], location: str) -> None:
        self.spark, self.model, self.location = spark, model, location.rstrip("/")
        self.stored = MonthlyTables(spark, location)

    def _with_new_events(self, claims: DataFrame, state: list) -> DataFrame:
        """The event dimension with the pairs of type and specialty that ``claims`` bring, numbered after the others."""
        found = dimensions.dim_event(claims)
        known = self.stored.table(EVENTS, state=state)
        if known is None:
            return found
        known = known.select(found.columns)
        pair = ["tipo_evento", "especialidade"]
        new = found.alias("n").join(known.select(*[F.col(c).alias(f"k_{c}") for c in pair], F.lit(True).alias("k")), reduce(
            lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"k_{c}")) for c in pair]), "left_anti")
        last = known.agg(F.max("sk_evento_saude")).first()[0] or 0
        new = number_rows(new.drop("sk_evento_saude"), pair, "sk_evento_saude").withColumn(
            "sk_evento_saude", F.col("sk_evento_saude") + last)
        return known.unionByName(new)

    def _changed_snapshot(self, claims: DataFrame, state: list) -> DataFrame:
        """The months of the snapshot in which ``claims`` meet a covered contract, with these claims added."""
        m = self.model
        if self.stored.table(SNAPSHOT, state=state) is None:
            built = facts.fact_contract_month(m["silver_contratos"], m["silver_beneficiarios"], claims, m["dim_empresa"],
                                              m["dim_plano"], m["dim_corretor"])
            return built.withColumn("mes", month_of("sk_mes_competencia"))
        more = facts.monthly_claims(claims, m["silver_beneficiarios"]).select(
            "contrato_id", month_of("mes").alias("mes"), F.col("valor_sinistros_mes").alias("mais_valor"),
            F.col("qtd_eventos_mes").alias("mais_qtd"))
        near = self.stored.table(SNAPSHOT, {r[0] for r in more.select("mes").distinct().collect()}, state)
        if near is None:
            return self.stored.table(SNAPSHOT, state=state).limit(0)
        touched = [r[0] for r in near.join(more, ["contrato_id", "mes"], "left_semi").select("mes").distinct().collect()]
        amount = F.col("valor_sinistros_mes") + F.coalesce("mais_valor", F.lit(0))
        return (near.where(F.col("mes").isin(touched)).join(more, ["contrato_id", "mes"], "left")
                .withColumn("valor_sinistros_mes", amount.cast(facts.MONEY))
                .withColumn("qtd_eventos_mes", (F.col("qtd_eventos_mes") + F.coalesce("mais_qtd", F.lit(0))).cast("int"))
                .select(near.columns))

    def add_claims(self, raw: DataFrame) -> None:
        """Take in one delivery of raw claims; rows delivered before, and whole deliveries, change nothing."""
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in raw.columns])
        mark = "-".join(map(str, raw.select(row.alias("r")).agg(F.count("r"), F.bit_xor("r"), F.sum(F.col("r") % 1_000_003)).first()))
        state = self.stored.state()
        before = self.stored.done(state)
        if mark in before:
            return
        number = len(before) + 1
        clean = claims_columns(raw.dropDuplicates(), row.alias("linha")).withColumn("mes", month_of("data_evento"))
        # Copies change no month, so the months are read without looking for copies.
        arrived = raw.select(parse_date("data_evento").alias("dia")).select(month_of("dia").alias("mes"))
        known = self.stored.table(CLAIMS, {r[0] for r in arrived.distinct().collect()}, state) if state else None
        if known is not None:
            same = F.col("evento_id").eqNullSafe(F.col("k_id")) & (F.col("linha") == F.col("k_linha"))
            clean = clean.join(known.select(F.col("evento_id").alias("k_id"), F.col("linha").alias("k_linha")), same, "left_anti")
        folder = f"{self.location}/arrived/{uuid.uuid4().hex}"
        changed = []
        if storage.publish_table(clean, folder) or not state:
            new = storage.read_table(self.spark, folder)
            events, m = self._with_new_events(new, state), self.model
            changed += self.stored.write(EVENTS, events.withColumn("mes", F.lit(None).cast("int")), number)
            events = self.stored.table(EVENTS, state=changed) or events
            booked = facts.fact_claims(new, m["silver_beneficiarios"], m["silver_contratos"], m["dim_beneficiario"],
                                       m["dim_empresa"], m["dim_plano"], events)
            touched = {r[0] for r in new.select("mes").distinct().collect()}
            for name, rows in ((CLAIMS, new), (FACT, booked.withColumn("mes", month_of("sk_data_evento")))):
                old = self.stored.table(name, touched, state)
                changed += self.stored.write(name, rows if old is None else old.unionByName(rows), number, "valor_sinistro")
            changed += self.stored.write(SNAPSHOT, self._changed_snapshot(new, state), number, "valor_sinistros_mes")
        self.stored.commit(state, changed, mark)

    def months(self) -> DataFrame:
        """Rows and amount of each month of both facts, and whether the newest delivery changed it."""
        state = self.stored.state()
        newest = max((r["entrega"] for r in state), default=0)
        rows = [(r["tabela"], r["mes"] and f"{r['mes'] // 100:04d}-{r['mes'] % 100:02d}", r["linhas"], r["valor"],
                 r["entrega"] == newest) for r in state if r["tabela"] in (FACT, SNAPSHOT)]
        return self.spark.createDataFrame(rows, "tabela string, ano_mes string, linhas long, valor decimal(28,2), regravado boolean")
