"""Text quality by the perplexity of n-gram models of trusted text.

One model predicts a text word by word (see :mod:`sharetally.llm.word_model`).  Lists of
words and words in senseless order make a text hard to predict.

The other predicts its spelling, symbol by symbol, with interpolated modified
Kneser-Ney smoothing, learned from all trusted documents.  A symbol is a byte
folded to one of 64 classes: letters, one class for capitals, one for digits,
marks, parts of accented letters, and a sign that stands for a whole word that
repeats the word before it.  So odd spelling, symbol noise, shouting and
stuck repetition show too.  With 64 symbols there can be no more than
``64**ORDER`` n-grams however large the corpus is, so this model has a fixed size
and goes to every task.

A document is kept if neither perplexity is much higher than nearly all trusted
documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.llm import word_model
from sharetally.llm.staging import chunks, mark_ids, raw_texts, staged
from sharetally.llm.words import find_words, hash_words

ORDER = 4
BITS = 6  # for each symbol
QUANTILE = 0.999
MARGIN = 0.2  # how far above the quantile a short text may still be, as a share of it
SHORT_SYMBOLS = 100  # the margin of longer texts shrinks with their length, as their means vary less
PRIOR_SYMBOLS = 60  # a short text's mean is drawn towards the usual one as if it had so many more symbols
SHORT_WORDS, PRIOR_WORDS = 20, 12  # the same for words
_CHUNK_BYTES = 2 << 20
_EDGE, _REPEAT = 0, 63
_SCORES = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("trusted", pa.bool_()), ("surprise", pa.float64()), ("symbols", pa.int64()),
                     ("word_surprise", pa.float64()), ("words", pa.int64())])
_SCORE_COLUMNS = "doc_id bigint, lang string, trusted boolean, surprise double, symbols bigint, word_surprise double, words bigint"


def _symbol_table() -> np.ndarray:
    table = np.full(256, 51, np.int32)  # other ASCII
    table[97:123] = np.arange(1, 27)
    table[65:91] = 27
    table[48:58] = 28
    table[list(b" \t\x0b\x0c\r")] = 29
    table[10] = 30
    marks = b".,;:!?'\"()-/|*#$%&=_"
    table[list(marks)] = np.arange(31, 31 + len(marks))
    table[0xC3], table[0xC4:0xE0], table[0xE0:0xF0], table[0xF0:] = 52, 53, 54, 55
    table[0xC2] = 53
    table[0x80:0xC0] = 56 + np.arange(64) * 7 // 64
    return table


_SYMBOLS = _symbol_table()


def symbol_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol of the texts, as one number, and
    where each text's begin.  Each text has an end symbol, so none is empty."""
    gap = b"\n" * ORDER
    data = np.frombuffer(gap + b"".join(text + gap for text in texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = ORDER + np.concatenate(([0], np.cumsum(lengths + ORDER)))[:-1]
    symbols = _SYMBOLS[data]
    symbols[:ORDER] = _EDGE
    for i in range(ORDER):
        symbols[first + lengths + i] = _EDGE
    starts, ends = find_words(data)
    hashes, text = hash_words(data, starts, ends), np.searchsorted(first, starts, "right")
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1
    marks = np.zeros(len(data) + 1, np.int32)  # a repeated word and the space before it shrink to one sign
    marks[ends[again - 1]] += 1
    marks[ends[again]] -= 1
    kept = np.cumsum(marks[:-1]) == 0
    kept[starts[again]] = True
    symbols[starts[again]] = _REPEAT
    grams = symbols = symbols[kept]
    for back in range(1, ORDER):
        grams = grams | np.concatenate((np.zeros(back, np.int32), symbols[:-back] << BITS * back))
    place = np.cumsum(kept) - 1
    wanted = np.ones(len(grams), bool)
    wanted[:ORDER] = False
    for i in range(1, ORDER):
        wanted[place[first + lengths + i]] = False
    return grams[wanted], place[first] - ORDER - np.arange(len(texts)) * (ORDER - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = raw_texts(batch.column("text"))
        found = [np.unique(symbol_grams(texts[a:b])[0], return_counts=True) for a, b in chunks(texts, _CHUNK_BYTES)]
        if found:
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int32()), pa.array(counts)], names=["gram", "n"])


def _one_order(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney for the n-grams of one order: each n-gram's
    discounted share of its context, and each context's back-off weight."""
    seen = counts.agg(*(F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(x, 1) for x in seen)
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(k - (k + 1) * y * more / less, 0.1), k - 0.1) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    off = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    rows = counts.withColumn("context", F.shiftright("gram", BITS)).withColumn("discount", off)
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("held"))
    shares = rows.join(contexts, "context").select("gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"))
    return shares, contexts.select("context", (F.col("held") / F.col("total")).alias("weight"))


def train(trusted: DataFrame) -> np.ndarray:
    """The surprise, in nats, of each possible n-gram's last symbol, learned
    from every row of ``trusted``; without any, all symbols are as likely."""
    counts = staged(trusted.select("text").mapInArrow(_count, "gram int, n bigint").groupBy("gram").agg(
        F.sum("n").alias("n")), "symbol-counts")
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):  # below the highest order: how many different symbols come before
        orders.append(orders[-1].groupBy((F.col("gram").bitwiseAND((1 << BITS * order) - 1)).alias("gram")).agg(F.count("*").alias("n")))
    chances = np.full(1 << BITS, 1 / (1 << BITS), np.float32)
    for order, rows in enumerate(reversed(orders), 1):
        shares, weights = (table.toArrow() for table in _one_order(rows))
        back_off = np.ones(1 << BITS * (order - 1), np.float32)
        back_off[weights["context"].to_numpy()] = weights["weight"].to_numpy()
        lower = chances if order > 1 else chances[None]
        # context (a, b, c) and next symbol d back off to d after (b, c)
        chances = (back_off.reshape(-1, max(lower.size >> BITS, 1), 1) * lower.reshape(1, -1, 1 << BITS)).ravel()
        chances[shares["gram"].to_numpy()] += shares["share"].to_numpy().astype(np.float32)
    return (-np.log(chances)).astype(np.float16)


def score(documents: DataFrame, spelling: np.ndarray, vocabulary: word_model.Vocabulary, chances: np.ndarray) -> DataFrame:
    """For each row its whole text's surprise in nats at its symbols and at its
    words, and how many it has of both.  ``documents`` has ``doc_id, lang, text,
    trusted``."""
    shared = documents.sparkSession.sparkContext.broadcast((spelling, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = shared.value
        count = 0
        for batch in batches:
            texts = raw_texts(batch.column("text"))
            for a, b in chunks(texts, _CHUNK_BYTES):
                grams, starts = symbol_grams(texts[a:b])
                surprise = np.add.reduceat(table[grams].astype(np.float64), starts)
                symbols = np.diff(np.append(starts, len(grams)))
                part = batch.slice(a, b - a)
                trusted = part.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                packed, sizes, rare = word_model.pack_pairs(texts[a:b], trusted, words)
                about = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), part.column("trusted"), *map(pa.array, (surprise, symbols, rare, sizes))], schema=_SCORES)
                chunk, count = word_model.chunk_number(count), count + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard for shard, _ in packed], pa.int32()), pa.array([chunk] * len(packed), pa.int64()),
                     pa.array([pairs for _, pairs in packed], pa.binary()),
                     pa.array([None if shard else about.serialize().to_pybytes() for shard, _ in packed], pa.binary())],
                    names=["shard", "chunk", "pairs", "about"])

    rows = documents.select("doc_id", "lang", "text", "trusted").mapInArrow(run, "shard int, chunk bigint, pairs binary, about binary")
    return word_model.sum_by_text(rows, chances, _SCORES, _SCORE_COLUMNS)


def judge(documents: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, spelling, spelling_threshold,
    keep`` for each row of ``documents``: the perplexity of its words and that of
    its symbols, each with the most that is allowed.

    ``trusted_ids`` has the ``doc_id`` of trusted documents.  A threshold is
    the given quantile of their perplexities in one language, and a margin that
    shrinks with the text's length; a language without trusted documents, or a
    null one, has the quantile over all.
    Without any trusted documents all are kept."""
    ids = trusted_ids.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    marked = mark_ids(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "text"), "doc_id", ids, "trusted")
    trusted = marked.where("trusted")
    vocabulary = word_model.learn_vocabulary(trusted)
    scores = staged(score(marked, train(trusted), vocabulary, word_model.continuations(trusted, vocabulary)), "text-surprise")
    known = scores.where("trusted")
    usual = known.agg(F.sum("word_surprise") / F.sum("words"), F.sum("surprise") / F.sum("symbols")).first()
    perplexity = _perplexity("word_surprise", "words", PRIOR_WORDS, usual[0])
    spelling = _perplexity("surprise", "symbols", PRIOR_SYMBOLS, usual[1])
    limits = staged(known.withColumn("perplexity", perplexity).withColumn("spelling", spelling).rollup("lang").agg(
        F.grouping("lang").alias("all"), F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"),
        F.percentile_approx("spelling", quantile, 10_000).alias("spelling_threshold")), "quality-limits")
    overall = limits.where(F.col("all") == 1).select("threshold", "spelling_threshold").first() or (None, None)
    by_language = limits.where("all = 0 AND lang IS NOT NULL").select("lang", "threshold", "spelling_threshold")
    threshold = _limit("threshold", overall[0], "words", SHORT_WORDS)
    spelling_threshold = _limit("spelling_threshold", overall[1], "symbols", SHORT_SYMBOLS)
    return scores.join(by_language, "lang", "left").select(
        "doc_id", "lang", perplexity.alias("perplexity"), threshold.alias("threshold"),
        spelling.alias("spelling"), spelling_threshold.alias("spelling_threshold"),
        ((perplexity <= threshold) & (spelling <= spelling_threshold)).alias("keep"))


def _perplexity(surprise: str, size: str, prior: int, usual: float | None) -> Column:
    return F.exp((F.col(surprise) + prior * (usual or 0.0)) / (F.col(size) + prior))


def _limit(threshold: str, overall: float | None, size: str, short: int) -> Column:
    margin = MARGIN * F.least(F.lit(1.0), short / F.col(size))
    return F.coalesce(threshold, F.lit(overall or float("inf"))) * (1 + margin)
