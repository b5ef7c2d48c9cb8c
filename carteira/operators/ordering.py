"""Global order without a single-partition window.

A global ``row_number()`` or running sum over ``Window.orderBy`` moves every
row into one task. Here rows are range-partitioned on the sort key (plus a
hash tie-breaker, so one heavy key still spreads over several partitions),
numbered inside each partition, and shifted by the sizes (and sums) of the
partitions before them. Only one small row per partition is broadcast back,
so the work grows with the data across all executors.

Partition sizes and row positions must describe the same partitions, so the
partition count is fixed (adaptive execution may not merge partitions) and
the numbered rows are checkpointed to the session's checkpoint folder before
sizes are taken: both come from the same stored rows, and a lost executor
cannot renumber a partition differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.joins import shuffled
from carteira.sources.storage import shared_location

_PART, _POS, _MID, _TIE = "__nr_part", "__nr_pos", "__nr_mid", "__nr_tie"
_LOW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def stored(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared folder."""
    shared_location(df.sparkSession)
    return df.checkpoint(eager=True)


def _sort_columns(df: DataFrame, order_by: list[str | Column]) -> list[Column]:
    cols = []
    for c in order_by:
        cols.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return cols


def number_rows(df: DataFrame, order_by: list[str | Column], name: str,
                running_sum: str | None = None, running_name: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order_by`` order (NULLs first for plain column names).

    Rows equal in every sort key take consecutive numbers in an open order.
    With ``running_sum``, also add the cumulative sum of that column in the
    same order (inclusive of the row) as ``running_name``.
    """
    spark = df.sparkSession
    sort_cols = _sort_columns(df, order_by)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    staged = df.withColumn(_TIE, tie)
    keys = sort_cols + [F.col(_TIE).asc()]
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (staged.repartitionByRange(count, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_MID, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_MID), _LOW_BITS))
              .withColumn(_POS, F.col(_MID).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))
    tagged = stored(tagged)
    aggs = [F.count(F.lit(1)).alias("__nr_n")]
    if running_sum:
        aggs.append(F.sum(running_sum).alias("__nr_s"))
    sizes = tagged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__nr_n").over(before), F.lit(0)).alias("__nr_off_n"),
        *([F.sum("__nr_s").over(before).alias("__nr_off_s")] if running_sum else []),
    )
    out = tagged.join(F.broadcast(offsets), _PART, "left")
    out = out.withColumn(name, (F.col("__nr_off_n") + F.col(_POS) + 1).cast("bigint"))
    if running_sum:
        within = (Window.partitionBy(_PART).orderBy(_POS)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(
            running_name or f"{running_sum}_acumulado",
            F.coalesce(F.col("__nr_off_s"), F.lit(0)) + F.sum(running_sum).over(within),
        )
    return out.drop(_PART, _POS, _MID, _TIE, "__nr_off_n", "__nr_off_s")


def average_ranks(df: DataFrame, value: str, name: str, group: str | None = None) -> DataFrame:
    """Add the average rank (ties share the mean of their positions) of ``value``.

    Ranks are 1-based and ascending among non-NULL values, per ``group`` if
    given; NULL values get a NULL rank. Ties collapse to one row per distinct
    value before ordering, so heavy ties cost nothing extra.
    """
    keys = ([group] if group else []) + [value]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("__t"))
    numbered = number_rows(counts, keys, "__pos", running_sum="__t", running_name="__cum")
    if group:
        # cumulative counts restart per group: subtract the rows of earlier groups
        before = numbered.groupBy(group).agg(F.min(F.col("__cum") - F.col("__t")).alias("__before"))
        numbered = (numbered.join(before, group)
                    .withColumn("__cum", F.col("__cum") - F.col("__before")))
    ranks = numbered.select(*keys, (F.col("__cum") - (F.col("__t") - 1) / 2.0).cast("double").alias(name))
    return df.join(shuffled(ranks), keys, "left")


def exact_quantiles(df: DataFrame, value: str, probs: list[float], group: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-NULL values sorted ascending (x_0..x_{n-1}), quantile p is read
    at position h = p (n - 1): x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)).
    Returns (group?, prob, quantile) rows. The rows at the needed positions are
    found by an equi-join on their global position, never by collecting values.
    """
    keys = [group] if group else []
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    numbered = number_rows(data, keys + ["__v"], "__pos")
    if group:
        sizes = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    else:
        sizes = numbered.agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    targets = (sizes.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("__h", F.col("prob") * (F.col("__n") - 1))
               .withColumn("__lo", F.floor("__h").cast("bigint") + F.col("__first"))
               .withColumn("__hi", F.ceil("__h").cast("bigint") + F.col("__first"))
               .withColumn("__frac", F.col("__h") - F.floor("__h")))
    lo = numbered.select(F.col("__pos").alias("__lo"), F.col("__v").alias("__vlo"))
    hi = numbered.select(F.col("__pos").alias("__hi"), F.col("__v").alias("__vhi"))
    joined = targets.join(shuffled(lo), "__lo", "left").join(shuffled(hi), "__hi", "left")
    return joined.select(
        *keys, "prob",
        (F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))).alias("quantile"),
    )
