"""License notices in texts: an exact containment join of blocks of words with short notice templates.

Each template has a word that names its license. Around every such word of a
text lies a block a little longer than the template, whether or not lines end
in it. A block matches a template when it holds at least ``threshold`` of the
template's distinct words, and all that name the license. Only words that templates use matter for that, so
each block is reduced to them first. The words are ordered from rare to
frequent over all blocks, and three exact filters keep the join small:

* length: a block with too few template words cannot match;
* prefix: a match shares a word among the rarest of both sides;
* position: what follows the shared word must still be long enough.

What passes is verified by the full overlap; of several templates that match
one block, those with the largest overlap count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table

# Usual wordings of license notices: label, wording, and the words that name the license, the most telling one first.
TEMPLATES = (
    ("mit", "released under the mit license", "mit"),
    ("mit", "licensed under the mit license", "mit"),
    ("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "commons noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", "commons sharealike"),
    ("cc-by", "licensed under cc by 4 0", "cc by"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu 2"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("apache", "licensed under the apache license", "apache"),
    ("gpl", "licensed under the gnu general public license", "gnu"),
    ("mpl", "licensed under the mozilla public license", "mozilla"),
    ("bsd", "licensed under the bsd license", "bsd"),
)
SPARE_WORDS = 4  # how many words a block reaches further than its template on each side
# Phrases whose words, standing one after the other, name a license outright.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and all other characters from U+0080 on."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _places_of(words: Column, label: str, phrase: list[str]) -> Column:
    """(place, label) wherever the words of ``phrase`` stand one after the other."""
    starts = F.filter(F.transform(words, lambda w, i: F.when(w == phrase[0], i)), lambda i: i.isNotNull())
    places = F.filter(starts, lambda i: F.slice(words, i + 1, len(phrase)) == F.lit(phrase))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def _phrase_places(words: Column) -> Column:
    return F.concat(*(_places_of(words, label, phrase.split()) for label, phrase in PHRASES))


def _reach() -> dict[str, tuple[int, int]]:
    """Words before and after each naming word that belong to its block."""
    reach = {}
    for _, text, names in TEMPLATES:
        name, words = names.split()[0], text.split()
        before, after = reach.get(name, (0, 0))
        at = words.index(name)
        reach[name] = max(before, at + SPARE_WORDS), max(after, len(words) - 1 - at + SPARE_WORDS)
    return reach


def matching_blocks(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(key, place, label, containment) of each block of ``docs`` (key, text) that matches a template.

    place counts the words before the naming word.
    """
    spark = docs.sparkSession
    templates = [(i, label, sorted(set(text.split())), names.split()) for i, (label, text, names) in enumerate(TEMPLATES)]
    needed = {i: math.ceil(threshold * len(words)) for i, _, words, _ in templates}
    vocabulary = F.lit(sorted({w for _, _, words, _ in templates for w in words}))
    reach = _reach()
    before = F.create_map(*(F.lit(x) for name, (n, _) in reach.items() for x in (name, n)))
    after = F.create_map(*(F.lit(x) for name, (_, n) in reach.items() for x in (name, n)))
    named = docs.select("key", words_of(F.col("text")).alias("words")).where(F.arrays_overlap("words", F.lit(list(reach))))
    places = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(list(reach)), F.struct(i.alias("place"), w.alias("name")))),
        lambda p: p.isNotNull())

    def block(p: Column) -> Column:
        first = F.greatest(p["place"] - before[p["name"]], F.lit(0))
        return F.array_intersect(vocabulary, F.slice("words", first + 1, p["place"] + after[p["name"]] - first + 1))

    blocks = named.select("key", F.explode(F.transform(places, lambda p: F.struct(
        p["place"].alias("place"), p["name"].alias("name"), block(p).alias("words")))).alias("block"))
    blocks = blocks.select("key", "block.*").where(
        F.size("words") >= min(needed.values())).dropDuplicates(["key", "place"])  # equal texts have the same blocks

    seen = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    block_words = blocks.select("key", "place", "name", F.size("words").alias("size"), F.explode("words").alias("word"))
    by_rarity = Window.partitionBy("key", "place").orderBy("seen", "word")
    placed = block_words.join(F.broadcast(seen), "word").withColumn("at", F.row_number().over(by_rarity))  # vocabulary-sized

    wanted = spark.createDataFrame(
        [(i, label, names[0], names, len(words), needed[i], w) for i, label, words, names in templates for w in words],
        "template int, label string, name string, names array<string>, template_size int, needed int, word string")
    in_template = Window.partitionBy("template").orderBy(F.coalesce("seen", F.lit(0)), "word")
    prefixes = wanted.join(F.broadcast(seen), "word", "left").withColumn("template_at", F.row_number().over(in_template)).where(
        "template_at <= template_size - needed + 1").drop("seen")
    candidates = (
        placed.join(F.broadcast(prefixes), ["word", "name"])
        .where("size >= needed and at <= size - needed + 1")
        .where("least(size - at, template_size - template_at) + 1 >= needed")
        .select("key", "place", "template").distinct()
    )
    checked = (
        candidates.join(blocks, ["key", "place"])
        .join(F.broadcast(wanted.groupBy("template", "label", "needed", "names").agg(F.collect_list("word").alias("template_words"))), "template")
        .withColumn("overlap", F.size(F.array_intersect("words", "template_words")))
        .where("overlap >= needed and size(array_except(names, words)) = 0")
    )
    best = F.max("overlap").over(Window.partitionBy("key", "place"))
    return checked.withColumn("best", best).where("overlap = best").select(
        "key", "place", "label", (F.col("overlap") / F.size("template_words")).alias("containment"))


def license_notices(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_words, phrases (place and label), notices (place, label, containment).

    A null or empty text has no words, phrases or notices. Documents with equal
    text share their notices, so null and repeated doc_ids need no care. Other
    columns of ``docs`` are not used.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    found = matching_blocks(texts.select("key", "text"), threshold).groupBy("key").agg(
        F.collect_set(F.struct("place", "label", "containment")).alias("notices"))
    named = texts.select("doc_id", "key", words_of(F.col("text")).alias("words")).select(
        "doc_id", "key", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", F.lit([phrase.split()[0] for _, phrase in PHRASES])), _phrase_places(F.col("words")))
        .otherwise(F.array().cast("array<struct<place: int, label: string>>")).alias("phrases"),
    )
    return named.join(found, "key", "left").select(
        "doc_id", "n_words", "phrases",
        F.coalesce("notices", F.array().cast("array<struct<place: int, label: string, containment: double>>")).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document of the documents table."""
    base, notices = F.col("phrases.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places = F.col("phrases.place")
    return license_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
