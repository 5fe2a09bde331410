"""Toxicity scores by gradient-boosted trees over a few dense features.

The features describe a whole text: how densely it uses words of a lexicon of
abuse, how near these stand to second-person words, how much of it is capitals
and punctuation, and how many words are written to dodge filters (``st*pid``,
``1d10t``).  The lexicon is learned from labelled texts: words and word stems
that toxic documents use and others don't.  Isotonic regression turns the
trees' output into a probability.

The labels' rows are split by a hash of ``doc_id``, which is never a feature:
the lexicon is learned on both halves of the training rows in turn and applied
to the other, so the trees see it as new texts will.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import raw_texts, staged

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 15, 3
THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6)
LEXICON_TERMS = 2_000
SURPRISE, MIN_WEIGHT = 15.0, 0.9
NEAR_WORDS = 5

SECOND_PERSON = frozenset(
    "you your yours yourself u ur "  # English
    "du dich dir dein deine deinen deiner ihr euch euer eure "  # German
    "tu te toi ton ta tes vous votre vos "  # French
    "tú ti tus usted ustedes vosotros vuestro vuestra".split())  # Spanish
_LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_OUTER = regex.compile(r"^[^\p{L}\p{N}@$]+|[^\p{L}\p{N}@$*]+$")
_DODGE = regex.compile(r"\p{L}+[\d@$*!]+\p{L}+|[@$]\p{L}+")
_REMEMBERED_WORDS = 300_000

FEATURES = ("terms", "term_share", "distinct_terms", "strongest", "near_second_person", "second_person_share",
            "capital_share", "capital_word_share", "punctuation_share", "exclamation_share", "dodge_share", "log_words")


@lru_cache(maxsize=1 << 18)
def plain_word(word: str) -> str:
    """A word as the lexicon lists it: without outer punctuation, lower case,
    look-alike characters turned back into letters."""
    word = _OUTER.sub("", word).lower()
    return word if word.isalpha() else word.translate(_LOOKALIKES).replace("*", "")


def terms_of(word: str) -> list[str]:
    """A word and its stems, which end in ``-``."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) > n)]


class TextMeter:
    """Measures texts against one lexicon of terms and weights."""

    def __init__(self, lexicon: dict[str, float]):
        self.terms = {term: i for i, term in enumerate(lexicon)}
        self.weights = np.array([*lexicon.values(), 0.0])
        self.known: dict[str, int] = {}

    def classify(self, word: str) -> int:
        """What a word is, as one number: three flags and its strongest term."""
        plain = plain_word(word)
        term = max((self.terms[t] for t in terms_of(plain) if t in self.terms),
                   key=self.weights.__getitem__, default=len(self.terms))
        dodges = not word.isalpha() and bool(_DODGE.fullmatch(_OUTER.sub("", word)))
        return term << 3 | (plain in SECOND_PERSON) << 2 | (len(word) > 1 and word.isupper()) << 1 | dodges

    def measure(self, text: bytes) -> list[float]:
        """The features of one whole text, in the order of ``FEATURES``."""
        words = text.decode("utf-8", "replace").split()
        known = self.known
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.classify(word)
        kinds = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        terms = kinds >> 3
        hits = np.flatnonzero(terms < len(self.terms))
        you = np.flatnonzero(kinds & 4)
        near = 0
        if len(hits) and len(you):
            after = np.searchsorted(you, hits)
            gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - hits), np.abs(hits - you[np.maximum(after - 1, 0)]))
            near = int((gap <= NEAR_WORDS).sum())
        letters = np.bincount(np.frombuffer(text, np.uint8), minlength=128)
        count, size = max(len(words), 1), max(len(text), 1)
        marks = int(letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum())
        return [float(len(hits)), len(hits) / count, float(len(np.unique(terms[hits]))),
                float(self.weights[terms[hits]].max(initial=0.0)), near / count, len(you) / count,
                int(letters[65:91].sum()) / size, int((kinds >> 1 & 1).sum()) / count, marks / size, int(letters[33]) / size,
                int((kinds & 1).sum()) / count, float(np.log1p(len(words)))]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of each half a term is found."""
    for batch in batches:
        found: Counter = Counter()
        for text, toxic, half in zip(raw_texts(batch.column("text")), batch.column("toxic").to_pylist(),
                                     batch.column("half").to_pylist()):
            words = {plain_word(w) for w in set(text.decode("utf-8", "replace").split())}
            found.update((term, toxic, half) for term in {t for w in words if len(w) > 1 for t in terms_of(w)})
        yield pa.RecordBatch.from_pydict({
            "term": [k[0] for k in found], "toxic": [k[1] for k in found], "half": [k[2] for k in found],
            "n": list(found.values())}, schema=pa.schema([("term", pa.string()), ("toxic", pa.int32()),
                                                          ("half", pa.int32()), ("n", pa.int64())]))


def learn_lexicons(training: DataFrame) -> list[dict[str, float]]:
    """Lexicons of the first half, of the second half, and of both.

    A term belongs to one if toxic texts hold it far oftener than others, too
    much so for chance (a likelihood ratio over ``SURPRISE``); its weight is
    the share of toxic texts among those that hold it, classes weighted alike."""
    sizes = {(r["half"], r["toxic"]): r["count"] for r in training.groupBy("half", "toxic").count().collect()}
    counts = staged(training.mapInArrow(_count_terms, "term string, toxic int, half int, n bigint")
                    .groupBy("term", "toxic", "half").agg(F.sum("n").alias("n")), "term-counts")
    out = []
    for halves in ([0], [1], [0, 1]):
        bad, good = (max(sum(sizes.get((h, label), 0) for h in halves), 1) for label in (1, 0))
        share = bad / (bad + good)
        k, n = F.col("bad"), F.col("bad") + F.col("good")
        surprise = 2 * (k * F.log(k / (n * share)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0))
        weight = (k / bad) / (k / bad + (n - k + 0.5) / good)
        found = counts.where(F.col("half").isin(halves)).groupBy("term").agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")).where("bad > 0").select(
            "term", weight.alias("weight"), surprise.alias("surprise")).where(
            (F.col("surprise") > SURPRISE) & (F.col("weight") > MIN_WEIGHT))
        out.append({r["term"]: r["weight"] for r in found.orderBy(F.desc("surprise"), "term").limit(LEXICON_TERMS).collect()})
    return out


def _measure(lexicons: list[dict[str, float]], passed: list[str]):
    """Features of each text; ``lexicon`` in the rows says by which lexicon."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meters = [TextMeter(lexicon) for lexicon in lexicons]
        for batch in batches:
            found = [meters[which].measure(text) for which, text in
                     zip(batch.column("lexicon").to_pylist(), raw_texts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in passed]
                                             + [pa.array(found, pa.list_(pa.float64()))], names=[*passed, "features"])

    return run


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """Which of ``folds`` equal parts a document is in."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)).cast("int")


class ToxicityModel:
    """A lexicon, the trees and their calibration."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, base_rate: float):
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id, score`` for each row of ``documents``: the probability
        that it is toxic.  A null text is scored as an empty one."""
        rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.lit(0).alias("lexicon"))
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.base_rate).alias("score"))
        found = rows.mapInArrow(_measure([self.lexicon], ["doc_id"]), "doc_id bigint, features array<double>")
        return self.calibration.transform(_raw(self.trees, found)).select(
            "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw(trees, rows: DataFrame) -> DataFrame:
    """The trees' probability, not yet calibrated."""
    scored = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents, ``labels`` having ``doc_id, toxic``.

    At most ``max_rows`` labels are used, chosen by a hash of their id; rows
    with a null id or label are left out.  Where all labels are alike, every
    text gets their share as its score."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    training = staged(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half"),
        (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0).cast("int").alias("calibrates")), "toxicity-training")
    rate = training.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel({}, None, None, rate)
    first, second, whole = learn_lexicons(training)
    rows = staged(training.withColumn("lexicon", 1 - F.col("half")).mapInArrow(
        _measure([first, second], ["toxic", "calibrates"]), "toxic int, calibrates int, features array<double>"),
        "toxicity-features").coalesce(4)
    fit = rows.where("calibrates = 0").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(fit)
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(
        _raw(trees, rows.where("calibrates = 1")))
    return ToxicityModel(whole, trees, calibration, rate)
