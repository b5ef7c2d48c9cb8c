"""Quality rules as a ledger of bits: every rule is evaluated once, policies choose among the bits later.

The ledger holds each document's measurements and one integer with a bit for every rule that it fails. A policy
is a versioned mask over those bits, so trying another policy, or counting what each rule removes alone, reads
the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import read_documents

WINDOW = 8
SPACE, WORD = r"[ \t-\r]", r"[^ \t-\r]"
SYMBOL = "[#*$%&|<>]"
#: Rules by bit, as SQL conditions over the measurements.
RULES = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "n_symbols * 4 > n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}
#: Policies by version: the rules whose failure removes a document.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}
BASE_POLICY, CURRENT_POLICY = 1, 2


def mask_of(names: tuple[str, ...]) -> int:
    """Bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(n) for n in names)


def _windows(hashes: Column) -> Column:
    """Hash of each window of consecutive words, from the hashes of the words."""
    last = F.size(hashes) - WINDOW
    return F.when(last > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by windows that occur twice or more in the text.

    Sorted by hash, equal windows are neighbours. The places of those with an equal neighbour are put back in text
    order, and each adds the words up to the next place, a whole window at most.
    """
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def places(ranked: Column) -> Column:
        equal = F.filter(ranked, lambda w, i: (F.get(ranked, i - 1)["hash"].eqNullSafe(w["hash"]))
                         | (F.get(ranked, i + 1)["hash"].eqNullSafe(w["hash"])))
        return F.sort_array(F.transform(equal, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    let = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return let(order, lambda ranked: let(places(ranked), covered))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each text: doc_id and counts of words, lines, characters and repeats.

    Words are runs of characters other than ASCII white space. A null text counts as empty; repeated rows and
    null ids keep a row each; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .select("doc_id", (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
                lines.alias("lines"),
                F.transform(F.array_remove(F.split("text", SPACE + "+"), ""), lambda w: F.xxhash64(w)).alias("words"))
        .select("*", _windows(F.col("words")).alias("windows"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _words_in_repeats(F.col("windows")))
                .otherwise(0).cast("long").alias("n_repeat_words")))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document with ``failures``: bit i is set if it fails the i-th of RULES."""
    failed = [F.when(F.expr(condition), F.lit(1 << i).cast("long")).otherwise(0)
              for i, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", reduce(Column.bitwiseOR, failed))


def breaks(version: int) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[version]))) != 0


def ablation(entries: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy removes: rule, failing documents, and those that no other rule removes.

    One pass over the ledger counts documents per distinct bit pattern; the rest reads those few patterns.
    """
    mask = mask_of(POLICIES[version])
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask_of((name,))).cast("long").alias("bit"))
                      for name in POLICIES[version]])
    return (patterns.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of every document with the verdicts of the base policy and of the current one."""
    return ledger(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        breaks(BASE_POLICY).alias("base_failed"), (~breaks(CURRENT_POLICY)).alias("kept"), "failures")
