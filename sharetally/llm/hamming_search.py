"""Approximate nearest neighbours by multi-index hashing of binary codes.

Each vector gets a code of one bit per direction.  The directions are learned on
a bounded sample: principal axes, rotated until the signs lose as little as
possible.  A code is split into substrings of eight bits and each substring is
indexed on its own.  If two codes differ in at most ``radius`` bits, then by the
pigeonhole principle some substring differs in at most ``radius // substrings``,
so looking up all values that near to the query's substrings finds every code
within the radius.  What is found is ranked by the vectors themselves.

The index is divided into parts of bounded size and the queries into blocks, and
a task searches one part for one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 300
COVERED = 0.985  # share of the sample's true neighbours that the radius must take in
PART_ROWS = 30_000
QUERY_BLOCK_ROWS = 5_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)
_DISTANCE = _BITS[np.arange(256)[:, None] ^ np.arange(256)[None]]


@dataclass
class Coder:
    """Turns vectors into codes; ``radius`` is the Hamming distance to search."""

    centre: np.ndarray
    directions: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector, whatever its length."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.centre) @ self.directions > 0, axis=1)


def learn_coder(sample: np.ndarray, wanted: int = 5, rounds: int = 30) -> Coder:
    """Fit the codes, and the radius that takes in nearly all of the sample's own
    nearest neighbours.  More rows only bring neighbours nearer."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    axes = np.linalg.eigh(np.cov((unit - centre).T).reshape(unit.shape[1], -1))[1][:, ::-1]
    flat = (unit - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((flat.shape[1],) * 2))[0]
    for _ in range(rounds):  # signs for this rotation, then the rotation nearest to these signs
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    coder = Coder(centre, axes @ turn)
    codes, queries = coder.encode(sample), np.arange(min(SAMPLE_QUERIES, len(sample)))
    near = unit[queries] @ unit.T
    near[queries, queries] = -2
    best = np.argsort(-near, axis=1)[:, :min(wanted, len(sample) - 1)]
    distances = _BITS[codes[queries][:, None] ^ codes[best]].sum(axis=2)
    coder.radius = int(np.quantile(distances, COVERED, method="higher")) if distances.size else 8 * codes.shape[1]
    return coder


class CodeIndex:
    """The codes of one part, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        reach = radius // codes.shape[1]
        self.balls = [np.flatnonzero(_DISTANCE[value] <= reach) for value in range(256)]
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders)]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
        met = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.orders, self.starts):
            ball = self.balls[value]
            for start, end in zip(starts[ball].tolist(), starts[ball + 1].tolist()):
                met[order[start:end]] = True
        rows = np.flatnonzero(met)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1, dtype=np.int32) <= self.radius]


def _pack(table: pa.Table) -> pa.Table:
    """All rows of a group as one row of flat arrays."""
    ids = table.column("vec_id").to_numpy().astype("<i8")
    vectors = table.column("embedding").combine_chunks().flatten().to_numpy().astype("<f4")
    return pa.table({"part": table.column("part")[:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                     "vectors": pa.array([vectors.tobytes()], pa.binary())})


def _search(coder: Coder, wanted: int):
    def unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row[f"{side}_ids"], "<i8")
        vectors = np.frombuffer(row[f"{side}_vectors"], "<f4").reshape(len(ids), -1).astype(np.float64)
        return ids, vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, vectors = unpack(row, "index")
                query_ids, queries = unpack(row, "query")
                index = CodeIndex(coder.encode(vectors), coder.radius)
                norms = np.linalg.norm(vectors, axis=1)
                found: list[tuple] = []
                for query_id, query, code in zip(query_ids.tolist(), queries, coder.encode(queries)):
                    rows = index.within_radius(code)
                    rows = rows[ids[rows] != query_id]
                    if len(rows) < wanted:  # too few so near: look at all
                        rows = np.flatnonzero(ids != query_id)
                    if len(rows) > 4 * wanted:  # those clearly too far go first
                        near = vectors[rows] @ query / norms[rows]
                        rows = rows[near >= np.partition(near, -wanted)[-wanted] - 1e-9 * np.linalg.norm(query)]
                    # each row is summed by itself, so that equal vectors get equal scores
                    cosine = (vectors[rows] * query).sum(axis=1) / (norms[rows] * np.linalg.norm(query))
                    for best in np.lexsort((ids[rows], -cosine))[:wanted]:
                        found.append((query_id, int(ids[rows[best]]), float(cosine[best])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])

    return run


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared: not null, all
    components finite, not all zero, and of the usual length."""
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < float('inf'))"
        " AND exists(embedding, x -> x != 0)")
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, wanted: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``wanted`` rows of
    ``embeddings`` with the largest cosine among those found, ties to the
    smaller ``vec_id``.

    ``queries`` has rows of the same kind; a row is never its own neighbour.
    Vectors that are null, zero or not finite take no part.  A ``vec_id`` given
    more than once counts once, with its largest vector in array order."""
    spark = embeddings.sparkSession
    rows, asked = (usable_vectors(df).groupBy("vec_id").agg(F.max("embedding").alias("embedding")) for df in (embeddings, queries))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if sample.num_rows < 2:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    coder = learn_coder(np.array(sample.column("embedding").to_pylist(), np.float64), wanted)
    parts, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, PART_ROWS), (asked, QUERY_BLOCK_ROWS)))

    def packed(df: DataFrame, count: int, side: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return df.select(part.alias("part"), "vec_id", "embedding").groupBy("part").applyInArrow(
            _pack, "part int, ids binary, vectors binary").select(
            F.col("part").alias(f"{side}_part"), F.col("ids").alias(f"{side}_ids"), F.col("vectors").alias(f"{side}_vectors"))

    index = packed(rows, parts, "index")
    blocks_of_queries = packed(asked, blocks, "query").withColumn("index_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = index.join(blocks_of_queries, "index_part").mapInArrow(_search(coder, wanted), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).select(
        "query_id", "rank", "vec_id", "score")
