"""Heuristic text-quality rules, compiled into native Spark expressions.

``THRESHOLDS`` is a plain table: a measure and the range in which a document
passes. All measures come from a few projections over the text column, without
a shuffle and without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that for was with as on be at by this are or from "
    "der die das und in zu den von mit ist des dem sich nicht ein eine als auch im auf für "
    "le la les de des du et un une en que qui dans pour par sur au est avec pas ou "
    "el los las de del y en que un una por con para se no su al lo es"
).split()

# Measure, least and greatest value that passes (None: no bound).
THRESHOLDS = [
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", None, 0.04),
    ("exclamation_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
]


def _count_chars(column: str, chars: str) -> Column:
    return F.length(column) - F.length(F.translate(column, chars, ""))


def _share(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 where there is nothing to divide."""
    return F.when(whole == 0, 0.0).otherwise(part / F.greatest(whole, F.lit(1)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and ratios that rules can name.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, ``n_dup_lines`` the lines with a word that equal
    an earlier line. A null text counts as empty and has zero everywhere.
    """
    spaced = F.translate("text", SEPARATORS, " " * len(SEPARATORS))
    words = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("words", F.array_remove(F.split(spaced, " "), ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.translate(x, SEPARATORS, "") != "")))
    n = F.size("words")

    # Windows as (hash, position), sorted so that equal ones are neighbours.
    triples = F.slice(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, n).alias("b"),
                                   F.slice("words", 3, n).alias("c")), 1, F.greatest(n - 2, F.lit(0)))
    windows = F.sort_array(F.transform(triples, lambda x, i: F.struct(
        F.xxhash64(x["a"], x["b"], x["c"]).alias("hash"), i.alias("place"))))
    counted = words.select(
        "doc_id", n.cast("long").alias("n_words"),
        (F.length("text") - _count_chars("text", SEPARATORS)).cast("long").alias("word_chars"),
        _count_chars("text", SYMBOLS).cast("long").alias("n_symbols"),
        _count_chars("text", "!").cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        windows.alias("windows"))

    none = F.array(F.lit(None).cast("struct<hash:long,place:int>"))
    beside = F.arrays_zip(F.col("windows").alias("own"), F.slice("windows", 2, F.size("windows")).alias("next"),
                          F.concat(none, "windows").alias("last"))
    repeated = F.filter(beside, lambda x: (x["own"]["hash"] == x["next"]["hash"]) | (x["own"]["hash"] == x["last"]["hash"]))
    placed = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["own"]["place"])))
    steps = F.arrays_zip(F.col("places").alias("own"), F.slice("places", 2, F.size("places")).alias("next"))
    covered = F.aggregate(steps, F.lit(0).cast("long"),
                          lambda total, x: total + F.least(F.lit(3), F.coalesce(x["next"] - x["own"], F.lit(3))))
    return (placed.withColumn("n_repeat_words", covered).drop("windows", "places")
            .withColumn("mean_word_length", _share(F.col("word_chars"), F.col("n_words")))
            .withColumn("symbol_ratio", _share(F.col("n_symbols"), F.col("word_chars")))
            .withColumn("exclamation_ratio", _share(F.col("n_exclamations"), F.col("word_chars")))
            .withColumn("stop_word_ratio", _share(F.col("n_stop_words"), F.col("n_words")))
            .withColumn("dup_line_ratio", _share(F.col("n_dup_lines"), F.col("n_lines"))))


def compile_rules(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """One condition that holds where every measure lies in its range."""
    passed = F.lit(True)
    for measure, least, most in thresholds:
        if least is not None:
            passed &= F.col(measure) >= least
        if most is not None:
            passed &= F.col(measure) <= most
    return passed


def judge_documents(docs: DataFrame, thresholds=None) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves;
    the threshold table judges the others. Every input row gives one row, null
    and repeated ids included; only ``doc_id`` and ``text`` are read.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (text_measures(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds or THRESHOLDS)))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_length", "symbol_ratio", "exclamation_ratio", "stop_word_ratio", "dup_line_ratio")
