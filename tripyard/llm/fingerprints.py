"""Document fingerprints by winnowing.

Every run of three words gets a hash, and of every two neighbouring hashes the
smaller is chosen, the right one of equals. Any four words in a row that two
texts share therefore put a common hash into both fingerprints, which makes
texts of a few words comparable too, and the position kept with each hash
tells where it lies.

A hash and its position are packed into one long, hash first and position
counted backwards, so that the plain minimum follows the rule for ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.id_ranges import range_number
from tripyard.llm.inputs import read_table

_POSITION_BITS = 30
_LAST_POSITION = (1 << _POSITION_BITS) - 1
_SPACES = " \t\n\x0b\x0c\r"


def _zip_later(values: Column, other: Column, apart: int, combine) -> Column:
    """Combine each of ``values`` with the element of ``other`` that stands ``apart`` places later, as far as there is one."""
    count = F.greatest(F.size(other) - apart, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), count), F.slice(other, F.lit(apart + 1), count), combine)


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the chosen (hash, position) pairs of column ``text`` as packed longs, in order of position.

    A text of one or two words has one hash over all of them; a text without
    words, or null, has an empty fingerprint.
    """
    combine = lambda a, b: F.xxhash64(a, b)
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    texts = texts.withColumn("__one", F.transform(words, lambda w: F.xxhash64(w)))
    texts = texts.withColumn("__gram", _zip_later(F.col("__one"), F.col("__one"), 1, combine))
    texts = texts.withColumn("__gram", _zip_later(F.col("__gram"), F.col("__one"), 2, combine))
    grams = F.when((F.size("__gram") == 0) & (F.size("__one") > 0), F.array(F.xxhash64("__one"))).otherwise(F.col("__gram"))
    texts = texts.withColumn("__gram", F.transform(grams, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, _POSITION_BITS + 1), _POSITION_BITS) + (F.lit(_LAST_POSITION) - i)))
    texts = texts.withColumn("__low", F.col("__gram"))
    texts = texts.withColumn("__low", _zip_later(F.col("__low"), F.col("__low"), 1, lambda a, b: F.least(a, b)))
    chosen = F.when((F.size("__low") == 0) & (F.size("__gram") > 0), F.array(F.array_min("__gram"))).otherwise(
        F.array_distinct("__low"))
    return texts.withColumn(name, chosen).drop("__one", "__gram", "__low")


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a packed fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """The first word of each chosen run, from 0."""
    return F.transform(fingerprint, lambda x: F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION)))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes in two columns of distinct hashes (Jaccard); two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def with_next_document(docs: DataFrame, rows_per_bucket: int = 2_000) -> DataFrame:
    """Add next_text and next_hashes: the text and fingerprint of the row with the next larger doc_id.

    ``docs`` has doc_id, text and hashes to be made here. After the last row
    comes the first. Rows are dealt into ranges of doc_id, and the first row of
    each range is also given to the range before it. Equal doc_ids are ordered
    by a hash of their text. Rows without a doc_id come before all others.
    """
    bucket = range_number(docs, "doc_id", rows_per_bucket)
    placed = docs.select("doc_id", "text", F.xxhash64("text").alias("order"), bucket.alias("bucket"))

    place = F.struct("doc_id", "order")
    firsts = placed.groupBy("bucket").agg(F.min(place).alias("first"))  # one row per range
    in_order = Window.orderBy("bucket")
    before = firsts.select(
        "bucket", F.col("first").alias("head"),
        F.coalesce(F.lag("bucket").over(in_order), F.max("bucket").over(Window.partitionBy(F.lit(0)))).alias("into"))
    heads = (
        placed.join(before, "bucket").where(place == F.col("head"))
        .select("doc_id", "text", "order", F.col("into").alias("bucket"), F.lit(True).alias("copy")).dropDuplicates(["bucket"])
    )
    together = placed.withColumn("copy", F.lit(False)).unionByName(heads).repartition("bucket")
    together = with_fingerprint(together, "text", "fingerprint").withColumn("hashes", hashes(F.col("fingerprint")))
    following = Window.partitionBy("bucket").orderBy("copy", "doc_id", "order")
    return (
        together.withColumn("next_text", F.lead("text").over(following)).withColumn("next_hashes", F.lead("hashes").over(following))
        .where("not copy").drop("copy", "bucket", "order")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table, compared with a half-replaced text and with the next document."""
    docs = with_next_document(read_table(spark, folder, "documents"))
    text, length = F.coalesce("text", F.lit("")), F.length(F.coalesce("text", F.lit("")))
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), length - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    docs = docs.select("doc_id", length.cast("long").alias("n_chars"), "hashes", "next_hashes",
                       positions(F.col("fingerprint")).alias("positions"), edited.alias("edited"))
    docs = docs.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256))
    docs = with_fingerprint(docs, "edited", "edited_fingerprint").withColumn("edited_hashes", hashes(F.col("edited_fingerprint")))
    digest = lambda column: F.md5(F.array_join(F.col(column).cast("array<string>"), " ").cast("binary"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", digest("hashes").alias("fingerprint"),
        digest("edited_hashes").alias("edited_fingerprint"), likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"), "positions")
