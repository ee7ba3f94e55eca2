"""Rule-based quality filter: a table of thresholds compiled into one projection of text measures.

Measures are plain column expressions. Repeated words are found by hashing
every window of eight words in three doubling steps (pairs of words, pairs of
pairs, ...), so the cost per word does not depend on the window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for was with der die das und ist von zu den mit nicht "
    "le la les et est une des que pour dans el los las una por con del en de"
).split()


@dataclass(frozen=True)
class Rule:
    """A document is kept if ``measure`` is at least ``low`` and at most ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] | None = None  # judges only texts in these languages, and texts of unknown language

    def holds(self, language: Column) -> Column:
        value = F.col(self.measure)
        inside = (value >= self.low if self.low is not None else F.lit(True)) & (
            value <= self.high if self.high is not None else F.lit(True))
        return inside if self.languages is None else inside | ~F.coalesce(language.isin(*self.languages), F.lit(True))


RULES = (
    Rule("n_words", low=20),
    Rule("repeated_word_ratio", high=0.3),
    Rule("mean_word_length", low=2, high=15),
    Rule("symbol_ratio", high=0.3),
    Rule("repeated_line_ratio", high=0.5),
    # Prose of the four languages has about 0.2, made-up words next to none.
    Rule("stop_word_ratio", low=0.04, languages=("en", "de", "fr", "es")),
)


def _pairs(hashes: Column, apart: int) -> Column:
    """Hash of each element with the one ``apart`` places later."""
    left = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), left), F.slice(hashes, F.lit(apart + 1), left), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(0).alias("i")))
    after = F.concat(F.slice(placed, F.lit(2), F.size(windows)), none)
    before = F.concat(none, F.slice(placed, F.lit(1), F.size(windows) - 1))
    marked = F.zip_with(
        F.zip_with(placed, after, lambda a, b: F.struct(a.alias("a"), (a["h"] == b["h"]).alias("same"))), before,
        lambda x, b: F.when(F.coalesce(x["same"], F.lit(False)) | F.coalesce(x["a"]["h"] == b["h"], F.lit(False)), x["a"]["i"]))
    places = F.sort_array(F.filter(marked, lambda i: i.isNotNull()))
    gaps = F.zip_with(
        places, F.slice(places, F.lit(2), F.size(windows)),
        lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``measures``: counts and ratios of each whole text.

    A null or empty text has counts of 0 and ratios of 0.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    step = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"), words.alias("words"))
    step = step.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    step = step.withColumn("windows", _pairs(F.col("hashes"), 1)).withColumn("windows", _pairs(F.col("windows"), 2))
    step = step.withColumn("windows", _pairs(F.col("windows"), 4))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    step = step.withColumn("lines", lines)
    long = lambda column: column.cast("long")
    step = step.select(
        "row",
        long(F.size("words")).alias("n_words"),
        long(F.length(F.translate("text", SPACES, ""))).alias("word_chars"),
        long(F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0))
        .alias("n_repeat_words"),
        long(F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
    )
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return step.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
        ratio("word_chars", "n_words").alias("mean_word_length"), ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_dup_lines", "n_lines").alias("repeated_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeated_word_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
    ).alias("measures"))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """row (the document as given), measures, and passes: whether every rule holds.

    A document without words fails by its length. A rule for certain languages
    passes texts that the column ``lang`` places in another one; where there is
    no such column, or no value, it judges them. Nulls, repeated rows and
    repeated ids need no care: each row is judged by its own text alone.
    """
    measured = measure(docs).select("row", "measures", "measures.*")
    language = F.col("row.lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    passes = F.lit(True)
    for rule in rules:
        passes = passes & rule.holds(language)
    return measured.select("row", "measures", passes.alias("passes"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    Each document is measured once: a plain filter on ``passes`` would be moved
    below the measures and repeat their expressions for every rule.
    """
    kept = F.when(F.col("passes"), F.array("row"))
    return apply_rules(docs).select(F.explode(kept).alias("row")).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict for each document of the documents table."""
    judged = apply_rules(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("row.doc_id", "measures.*", "passes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("passes")).alias("kept"), "n_stop_words")
