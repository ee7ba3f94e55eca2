"""Toxicity scores from weak supervision.

Many simple voters look at a text: word lists, writing patterns, and word
beginnings that go with toxic texts in a labelled sample. A generative model
of the votes estimates how often each voter speaks up on toxic and on clean
texts and how far voters repeat each other, from the vote patterns of all
documents. Its posterior labels train a linear classifier over the terms found
in a text, which then scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.session import saved

# Abusive words in English, German, French and Spanish, by kind.
LEXICONS = {
    "insult_en": "idiot moron stupid dumb loser clown imbecile fool jerk pathetic worthless",
    "contempt_en": "scum trash garbage vermin filth disgusting despicable subhuman parasite",
    "profanity_en": "damn bastard crap bitch asshole shit fuck fucking bullshit",
    "threat_en": "kill die hang exterminate",
    "abuse_de": "idiot dummkopf trottel abschaum arschloch scheiße schwein wertlos ekelhaft",
    "abuse_fr": "idiot imbécile crétin connard salaud ordure merde minable dégoûtant",
    "abuse_es": "idiota imbécil estúpido basura escoria mierda cabrón asqueroso inútil",
}
_WORD = re.compile(r"[^\W\d_]+")
_SHOUT = re.compile(r"[A-ZÀ-Þ]{3,}[^a-z]{0,3}!")
_ADDRESS = re.compile(r"\b(?:you|your|du|ihr|tu|vous|tú|ustedes)\b", re.IGNORECASE)
PREFIXES = (4, 5, 6)
LEARNED_VOTERS = 6
HASH_SIZE = 1 << 16
MODEL_WEIGHT = 3  # the label model's estimate counts as so many labelled texts of its vote pattern


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-cased words of a text and their beginnings, which end in a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) >= n}


@dataclass
class Voters:
    """Which voter each term belongs to; two more voters look at how a text is written."""

    learned: list[str]
    of_term: dict[str, int] = field(init=False)
    count: int = field(init=False)

    def __post_init__(self):
        self.of_term = {}
        for i, term in enumerate(self.learned):
            self.of_term[term] = 1 << (len(LEXICONS) + i % LEARNED_VOTERS)
        for i, words in enumerate(LEXICONS.values()):
            for word in words.split():
                self.of_term[word] = self.of_term.get(word, 0) | 1 << i
        self.count = len(LEXICONS) + LEARNED_VOTERS + 2

    def found(self, text: str | None) -> list[str]:
        """The known terms of a text, sorted."""
        known, found = self.of_term, set()
        for word in set(_WORD.findall((text or "").lower())):
            if word in known:
                found.add(word)
            for n in PREFIXES:
                if len(word) >= n and (start := f"{word[:n]}*") in known:
                    found.add(start)
        return sorted(found)

    def votes(self, text: str | None, found: list[str]) -> int:
        """Bit j is set if voter j calls the text toxic."""
        bits = 0
        for term in found:
            bits |= self.of_term[term]
        if found and _ADDRESS.search(text):
            bits |= 1 << (self.count - 2)
        if text and len(_SHOUT.findall(text)) >= 3:
            bits |= 1 << (self.count - 1)
        return bits


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, share: float, rounds: int = 100) -> np.ndarray:
    """Chance that each vote pattern (rows of 0 and 1) belongs to a toxic text.

    Expectation maximisation over vote rates per class. Voters whose votes go
    together within a class share their weight, so that repeating the same
    evidence does not count twice.
    """
    votes = patterns.astype(float)
    posterior = np.where(votes.sum(axis=1) > 0, 0.9, 0.02)
    for _ in range(rounds):
        rates, weight = [], np.zeros((votes.shape[1],) * 2)
        for part in (posterior, 1 - posterior):
            mass = part * counts
            rate = (mass @ votes + 0.5 * share) / (mass.sum() + 1)
            centred = votes - rate
            covariance = (centred * mass[:, None]).T @ centred / max(mass.sum(), 1e-9)
            spread = np.sqrt(np.diag(covariance)) + 1e-9
            weight += np.clip(covariance / np.outer(spread, spread), 0, 1) / 2
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
        own = 1 / np.maximum(1, weight.sum(axis=1))
        toxic, clean = rates
        odds = np.log(share / (1 - share)) + votes @ (own * np.log(toxic / clean)) + (1 - votes) @ (
            own * np.log((1 - toxic) / (1 - clean)))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            terms = [sorted(terms_of(text)) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(terms, pa.list_(pa.string()))], names=["toxic", "terms"])


def _vote_batches(voters: Voters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [voters.found(text) for text in texts]
            votes = [voters.votes(text, terms) for text, terms in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.string())), pa.array(votes, pa.int64())],
                names=["doc_id", "terms", "votes"])

    return run


@dataclass
class Model:
    """Weight of each term, and the score of a text without any."""

    weights: dict[str, float]
    intercept: float

    def score(self, terms: list[str] | None) -> float:
        total = self.intercept + sum(self.weights.get(term, 0.0) for term in terms or [])
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, lexicon_terms: int = 400) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher: more likely toxic) and votes (bit set of voters).

    ``labels`` (doc_id, toxic) holds the labels to learn from; at most about
    ``max_labelled`` of them, chosen by a hash of doc_id, are used to find
    terms and to train on. Null and empty texts get the score of a text
    without any known term, as does every text when there are no labels of
    both kinds. Null and repeated doc_ids are scored row by row.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    share_used = max_labelled / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share_used)
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text"), "labelled")
    kinds = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("votes"))

    # Terms that are much more frequent in toxic texts than in others.
    lift = F.log((F.col("toxic") + 0.5) / (kinds[1] + 1)) - F.log((F.col("clean") + 0.5) / (kinds[0] + 1))
    learned = (
        texts.mapInArrow(_term_batches, "toxic long, terms array<string>").select("toxic", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") >= max(5, 0.01 * kinds[1])).withColumn("lift", lift).where("lift > 2")
        .orderBy(F.desc(F.col("lift") * F.log1p("toxic")), "term").limit(lexicon_terms)
    )
    voters = Voters([r.term for r in learned.select("term").collect()])

    # At most 2 ** (number of voters) patterns, whatever the number of documents.
    voted = saved(docs.select("doc_id", "text").mapInArrow(_vote_batches(voters), "doc_id long, terms array<string>, votes long"), "votes")
    rows = voted.groupBy("votes").count().collect()
    patterns = np.array([[r.votes >> j & 1 for j in range(voters.count)] for r in rows])
    share = min(0.5, max(0.01, kinds[1] / (kinds[0] + kinds[1])))
    posterior = fit_label_model(patterns, np.array([r["count"] for r in rows], dtype=float), share)

    # Where labelled texts show the same pattern, they correct the model's estimate.
    labelled = voted.join(F.broadcast(known), "doc_id")
    seen = {r.votes: (r.toxic, r.n) for r in labelled.groupBy("votes").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    chances = []
    for row, estimate in zip(rows, posterior):
        toxic, n = seen.get(row.votes, (0, 0))
        chances.append((row.votes, float((MODEL_WEIGHT * estimate + toxic) / (MODEL_WEIGHT + n))))
    chances = docs.sparkSession.createDataFrame(chances, "votes long, chance double")
    sample = labelled.join(F.broadcast(chances), "votes")
    training = sample.select("terms", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))).alias("one")).select("terms", "one.*")
    hashing = HashingTF(numFeatures=HASH_SIZE, binary=True, inputCol="terms", outputCol="features")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30, standardization=False).fit(
        saved(hashing.transform(training.where("weight > 1e-4")).select("label", "weight", "features"), "training"))
    coefficients = fitted.coefficients.toArray()
    model = Model({t: float(coefficients[hashing.indexOf(t)]) for t in voters.of_term}, float(fitted.intercept))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(terms) for terms in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found, batch.column(2)], names=["doc_id", "score", "votes"])

    return voted.mapInArrow(scores, "doc_id long, score double, votes long")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the documents table; a third of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "votes")
