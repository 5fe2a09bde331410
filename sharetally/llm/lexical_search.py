"""Ranked lexical search over an index that is divided by document.

:func:`build_index` reads all texts once and stores them as blocks of postings.
:func:`search` ranks every document for each query, block by block.  Within a
block it works term by term, the rarest first, and keeps one accumulator for
each document that a term has found.  Once the terms still to come can't lift a
new document to the score of the ``k``-th best one so far, no accumulators are
added; those that exist are still updated exactly, so the ranking is exact too.
Tasks carry the ``k``-th best score from block to block, and only their best
documents leave them: postings are never shuffled.

A term is a run of letters, digits and bytes above 127, with A-Z lower-cased.
It is known by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sharetally.llm.staging import chunks, in_small_batches, raw_texts, staged
from sharetally.llm.words import NO_TERM, find_words, hash_words
from sharetally.operators.ranking import top_k_per_group

BEST = 50
LENGTH_SHARE = 50  # per cent of the saturation that depends on a document's length
BLOCK_BYTES = 4 << 20  # of text in a block of the index
QUERY_TERMS = 200_000  # in the queries that go to the tasks at once
_NO_ID = np.iinfo(np.int64).max
_INDEX = "documents bigint, words bigint, doc_ids array<bigint>, lengths binary, terms binary, ends binary, places binary, counts binary"


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of all texts, and the number of its text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, stops = find_words(data, NO_TERM)
    return hash_words(data, starts, stops), np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, doc_ids = raw_texts(batch.column("text")), batch.column("doc_id")
        for low, high in chunks(texts, BLOCK_BYTES):
            terms, owners = _terms(texts[low:high])
            lengths = np.bincount(owners, minlength=high - low)
            order = np.argsort(terms, kind="stable")
            terms, owners = terms[order], owners[order]
            first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])))[:len(terms)])
            counts = np.diff(np.append(first, len(terms)))
            terms, owners = terms[first], owners[first]
            start = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[:len(terms)])
            blobs = (lengths, terms[start], np.append(start, len(terms))[1:], owners.astype(np.int32), counts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), pa.array([doc_ids[low:high].to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([blob.tobytes()], pa.binary()) for blob in blobs)],
                names=["documents", "words", "doc_ids", "lengths", "terms", "ends", "places", "counts"])


def build_index(documents: DataFrame) -> DataFrame:
    """A stored index of the ``text`` of all rows, for :func:`search`.

    A null text has no terms.  Repeated rows are documents of their own.  A row
    without a ``doc_id`` counts and can be found; its id is null."""
    rows = in_small_batches(documents).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return staged(rows.mapInArrow(_postings, _INDEX), "lexical-index")


# ---- queries ----------------------------------------------------------------------

def _query_blocks(rows: Iterable[Row]) -> Iterator[dict[int | None, np.ndarray]]:
    """The distinct terms of each query, in blocks of about ``QUERY_TERMS``."""
    block, size = {}, 0
    for item_id, text in rows:
        block[item_id] = np.unique(_terms([text.encode()])[0])
        size += len(block[item_id])
        if size >= QUERY_TERMS:
            yield block
            block, size = {}, 0
    if size:
        yield block


def _holders(wanted: np.ndarray):
    """How many documents of each block hold each of the ``wanted`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(*(batch.column(name).to_pylist() for name in ("terms", "ends"))):
                terms, sizes = np.frombuffer(terms, np.uint64), np.diff(np.frombuffer(ends, np.int64), prepend=0)
                found = np.isin(terms, wanted)
                yield pa.RecordBatch.from_arrays([pa.array(terms[found].view(np.int64)), pa.array(sizes[found])], names=["term", "n"])

    return run


class _Best:
    """The best documents found so far for one query."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to count; an equal one may do."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _accumulate(found: list[tuple[int, np.ndarray, np.ndarray]], documents: int, k: int, least: int) -> np.ndarray:
    """Scores of a block's documents, exact for all that reach ``least`` and
    the ``k`` best; others may stay below their score.

    ``found`` holds the weight, places and gains of each term, rarest first."""
    scores = np.zeros(documents, np.int64)
    to_come = np.cumsum([weight * int(gains.max()) for weight, _, gains in reversed(found)])[::-1]
    adding = True
    for bound, (weight, places, gains) in zip(to_come.tolist(), found):
        if adding and documents > k:
            least = max(least, int(np.partition(scores, documents - k)[documents - k]))
        adding = adding and bound >= least
        if not adding:
            known = scores[places] > 0
            places, gains = places[known], gains[known]
        scores[places] += weight * gains
    return scores


def _rank(queries: dict[int | None, list[tuple[int, int]]], documents: int, words: int, k: int):
    """The ``k`` best documents of a task for each query, given as terms and
    weights, the rarest first."""
    wanted = np.unique(np.array([term for terms in queries.values() for term, _ in terms], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(k) for item in queries}
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([_NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
                lengths, ends = (np.frombuffer(row[name], np.int64) for name in ("lengths", "ends"))
                places, counts = (np.frombuffer(row[name], np.int32) for name in ("places", "counts"))
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // words
                terms = np.frombuffer(row["terms"], np.uint64)
                postings = {}
                for at in np.flatnonzero(np.isin(terms, wanted)).tolist():
                    low, high = int(ends[at - 1]) if at else 0, int(ends[at])
                    times = counts[low:high].astype(np.int64)
                    postings[int(terms[at])] = places[low:high], 1_000_000_000 * times // (1000 * times + 20 * norm[places[low:high]])
                for item, its_terms in queries.items():
                    found = [(weight, *postings[term]) for term, weight in its_terms if term in postings]
                    if found:
                        scores = _accumulate(found, len(ids), k, best[item].least())
                        good = np.flatnonzero(scores >= best[item].least())
                        best[item].add(scores[good], ids[good])
        for item, top in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(top.ids), pa.int64()), pa.array(top.ids, pa.int64(), mask=top.ids == _NO_ID),
                 pa.array(top.scores)], names=["item_id", "doc_id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``; rows with the same id make one
    query.  A score sums, over the query's distinct terms, a weight that is
    larger for rarer terms times a gain that grows with the term's occurrences
    and is less in long documents, all in whole numbers.  Documents without a
    score above 0 aren't listed, so a query without terms has no rows.  Equal
    scores rank by ``doc_id``, null last."""
    totals = index.agg(F.sum("documents"), F.sum("words")).first()
    documents, words = totals[0] or 0, totals[1] or 0
    texts = queries.where("text IS NOT NULL").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(
        F.concat_ws(" ", F.collect_set("text")).alias("text"))
    found = index.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in _query_blocks(texts.toLocalIterator()) if words else ():
        wanted = np.unique(np.concatenate(list(block.values())))
        holders = index.select("terms", "ends").mapInArrow(_holders(wanted), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        held = {term % (1 << 64): n for term, n in holders.collect()}  # at most the terms of the block
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in held.items()}
        ordered = {item: [(term, weights[term]) for term in sorted(filter(held.__contains__, terms.tolist()), key=held.get)]
                   for item, terms in block.items()}
        found = found.unionByName(index.drop("documents", "words").mapInArrow(
            _rank(ordered, documents, words, k), "item_id bigint, doc_id bigint, score bigint"))
    best = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, ["doc_id"])
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
