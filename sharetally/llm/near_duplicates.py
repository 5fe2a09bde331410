"""Exact Jaccard join of documents on word shingles, by a token-group matrix.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of at least ``MIN_PERCENT`` per cent.  Comparing all pairs is out of the
question, so similar documents are put into groups and each group is known by
the union of its tokens.  A document is compared with a group's members only if
it can be similar to one of them, by bounds that never rule out a real link:

1. *Tokens.*  In an order common to all documents (rare shingles first), two
   similar sets share at least ``MIN_SHARED`` of their first shingles.  Only these
   go into the matrix, and a group qualifies if a document shares that many.
2. *Distance from the centre.*  One minus the similarity is a metric.  Each group
   has a central document; a document too far from it, given the group's radius,
   can't be near any member.
3. *Profiles.*  Shingles counted by a few bits of their hash bound the size of an
   intersection from above, at an eighth of the data or less.

Members close to their centre are linked through it and aren't compared with
each other, so a large group of near copies costs a comparison for each, not
for each pair.  The rest is compared in blocks of bounded size, and a block
returns a spanning forest of its links.  Only
distinct sets take part, so copies cost nothing here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.llm.components import connected_components
from sharetally.llm.staging import chunks, in_small_batches, likely_members, only_ids, raw_texts, slices, staged
from sharetally.llm.words import find_words, hash_words, mix

SHINGLE_WORDS = 5
MIN_PERCENT = 75
MIN_SHARED = 4
FREQUENT_SHINGLES = 1 << 17  # so many get their place in the common order; it affects speed, never results
COUNTED_SHINGLES = 1 << 22  # how many a task counts at once to find them
BUCKET_TOKENS = 500_000
BLOCK_TOKENS = 100_000
SLICE_BYTES = 4 << 20  # of texts or sets in a Python worker at once; the work on them takes many times that
_CHUNK_BYTES = 1 << 20


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Fewer words than a
    shingle has make one shingle; no words make none."""
    for a, b in chunks(texts, _CHUNK_BYTES):
        data = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts[a:b]])
        starts, stops = find_words(data)
        words = hash_words(data, starts, stops)
        bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
        joined = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for i in range(SHINGLE_WORDS):
            joined = mix(joined + words[i:i + len(joined)] + np.uint64(i + 1))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(joined[low:high - SHINGLE_WORDS + 1])
            elif high > low:
                whole = np.zeros(1, np.uint64)
                for i, word in enumerate(words[low:high]):
                    whole = mix(whole + word + np.uint64(i + 1))
                yield mix(whole + np.uint64(high - low))
            else:
                yield np.zeros(0, np.uint64)


def set_number(shingles: np.ndarray) -> int:
    """The 64-bit number by which a set is known."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def least_overlap(size: int, percent: int = MIN_PERCENT) -> int:
    """How many shingles a set of ``size`` shares at least with a similar one."""
    return -(-size * percent // 100)


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each range of hashes, about one in each."""
    bits = max(4, len(shingles).bit_length())
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def most_overlap(a: bytes, b: bytes) -> int:
    """An upper bound for the intersection of two sets, from their profiles."""
    x, y = (np.frombuffer(p, np.uint8).astype(np.int64) for p in (a, b))
    if (x == 255).any() or (y == 255).any():
        return 1 << 60
    size = min(len(x), len(y))
    return int(np.minimum(x.reshape(size, -1).sum(axis=1), y.reshape(size, -1).sum(axis=1)).sum())


# ---- the sets of all documents ---------------------------------------------------

def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several of the different texts counted together share."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
        tokens.sort()
        found, counts = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts + 1)], names=["token", "n"])

    sets: list[np.ndarray] = []
    seen: set[int] = set()
    size = 0
    for batch in slices(batches, "text", SLICE_BYTES):
        for shingles in shingle_sets(raw_texts(batch.column("text"))):
            if (number := set_number(shingles)) not in seen:
                seen.add(number)
                sets.append(shingles)
                size += len(shingles)
        if size >= COUNTED_SHINGLES:
            yield counted(sets)
            sets, size = [], 0
    yield counted(sets)


def _frequent_shingles(rows: DataFrame) -> np.ndarray:
    """The most frequent shingles, the most frequent last."""
    top = rows.mapInArrow(_count_frequent, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "token").limit(FREQUENT_SHINGLES).toArrow()
    return top.column("token").to_numpy()[::-1].view(np.uint64)


def _describe(frequent: np.ndarray, percent: int):
    """Size, number and first shingles of each document's set; the last only
    where the task first sees the set."""
    order = np.argsort(frequent)
    tokens, places = frequent[order], (order + 1).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", SLICE_BYTES):
            sizes, numbers, firsts = [], [], []
            for shingles in shingle_sets(raw_texts(batch.column("text"))):
                number = set_number(shingles)
                sizes.append(len(shingles))
                numbers.append(number)
                if number in seen or not len(shingles):
                    firsts.append(None)
                    continue
                seen.add(number)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, shingles), len(tokens) - 1)
                    shingles = shingles[np.argsort(np.where(tokens[at] == shingles, places[at], 0), kind="stable")]
                firsts.append(shingles[:len(shingles) - least_overlap(len(shingles), percent) + MIN_SHARED].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64()),
                 pa.array(firsts, pa.binary())], names=["doc_id", "n_shingles", "doc", "first"])

    return run


# ---- shingles that at least two sets share -----------------------------------------

def _tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    firsts = batch.column("first").to_pylist()
    return np.frombuffer(b"".join(firsts), "<u8"), np.repeat(batch.column("doc").to_numpy(), [len(x) // 8 for x in firsts])


def _into_buckets(frequent: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, docs = _tokens_of(batch)
            rare = np.flatnonzero(~np.isin(tokens, frequent))
            order = rare[np.argsort(tokens[rare])]
            tokens, docs = tokens[order], docs[order]
            bucket = (tokens >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
            edges = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
            filled = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in filled], pa.int32()), pa.array([tokens[a:b].tobytes() for _, a, b in filled], pa.binary()),
                 pa.array([docs[a:b].tobytes() for _, a, b in filled], pa.binary())], names=["bucket", "tokens", "docs"])

    return run


def _find_shared(table: pa.Table) -> pa.Table:
    tokens, docs = (np.frombuffer(b"".join(table.column(name).to_pylist()), "<i8") for name in ("tokens", "docs"))
    order = np.argsort(tokens, kind="stable")
    tokens, docs = tokens[order], docs[order]
    same = tokens[1:] == tokens[:-1]
    keep = np.concatenate((same, [False])) | np.concatenate(([False], same))
    return pa.table({"token": tokens[keep], "doc": docs[keep]})


def _keep_frequent(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "first", SLICE_BYTES):
            tokens, docs = _tokens_of(batch)
            keep = np.isin(tokens, frequent)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[keep].view(np.int64)), pa.array(docs[keep])], names=["token", "doc"])

    return run


def _shared_tokens(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``token, doc`` for the first shingles that more than one set holds.

    Rare ones are found by sorting within buckets of hashes; a frequent one is
    known to be shared, so its many documents needn't meet in one task."""
    rows = sets.where("first IS NOT NULL").select("doc", "first")
    buckets = max(1, (rows.agg(F.sum(F.octet_length("first"))).first()[0] or 0) // 8 // BUCKET_TOKENS)
    rare = rows.mapInArrow(_into_buckets(frequent, buckets), "bucket int, tokens binary, docs binary").groupBy(
        "bucket").applyInArrow(_find_shared, "token bigint, doc bigint")
    return rare.unionByName(rows.mapInArrow(_keep_frequent(frequent), "token bigint, doc bigint")).distinct()


# ---- bounds -----------------------------------------------------------------------

def _needed(size: str, percent: int) -> Column:
    """How many first shingles two similar sets share at least."""
    return F.least(F.lit(MIN_SHARED), F.ceil(F.col(size) * percent / 100))


def _sizes_agree(size: str, low: str, high: str, percent: int) -> Column:
    """Whether a set can be similar to one with between ``low`` and ``high`` shingles."""
    return (F.col(size) * 100 >= F.col(low) * percent) & (F.col(high) * 100 >= F.col(size) * percent)


def _may_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose profiles allow the similarity ``least``."""
    for batch in batches:
        keep = []
        for a, b, n, m, least in zip(*(batch.column(name).to_pylist() for name in ("profile_a", "profile_b", "n_a", "n_b", "least"))):
            most = min(most_overlap(a, b), n, m)
            keep.append(most >= least * (n + m - most) - 1e-9)
        yield batch.select(["a", "b", "least"]).filter(pa.array(keep, pa.bool_()))


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "set_a", SLICE_BYTES):
        found = []
        for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            x, y = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append((common, len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), batch.column("least"), pa.array([c for c, _ in found], pa.int64()),
             pa.array([u for _, u in found], pa.int64())], names=["a", "b", "least", "common", "united"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, least, common, united`` for the pairs ``a, b, least`` that are at
    least as similar as that; the rest is left out."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("profile").alias(f"profile_{side}")), side)
    left = staged(pairs.mapInArrow(_may_reach, "a bigint, b bigint, least double"), "possible-pairs")
    whole = likely_members(sets.select("doc", "shingles"), "doc", left.select(F.explode(F.array("a", "b")).alias("doc")))
    for side in "ab":
        left = left.join(whole.select(F.col("doc").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return left.mapInArrow(_similarity, "a bigint, b bigint, least double, common bigint, united bigint").where(
        "common >= least * united - 1e-9").distinct()


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in slices(batches, "text", SLICE_BYTES):
        found = {set_number(s): s for s in shingle_sets(raw_texts(batch.column("text")))}
        new = [s for number, s in found.items() if number not in seen]
        seen |= found.keys()
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_number(s) for s in new], pa.int64()), pa.array([len(s) for s in new], pa.int64()),
             pa.array([profile(s) for s in new], pa.binary()), pa.array([s.tobytes() for s in new], pa.binary())],
            names=["doc", "n", "profile", "shingles"])


# ---- groups -----------------------------------------------------------------------

def _centres(tokens: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``doc, centre``: for each document, the one that is central to most of the
    tokens it shares.  Central is who shares most of its own first shingles: a
    text that others are variations of."""
    weight = sizes.select("doc", "n", (F.col("shared") / F.col("firsts")).alias("weight"))
    centre = tokens.join(weight, "doc").groupBy("token").agg(
        F.max(F.struct("weight", "doc", "n")).alias("top")).select("token", F.col("top.doc").alias("centre"), F.col("top.n").alias("centre_n"))
    votes = tokens.join(centre, "token").where("doc <> centre").groupBy("doc", "centre", "centre_n").agg(F.count("*").alias("votes"))
    near = votes.join(sizes.select("doc", "n"), "doc").where(
        (F.col("votes") >= _needed("n", percent)) & _sizes_agree("n", "centre_n", "centre_n", percent))
    return near.groupBy("doc").agg(F.max(F.struct("votes", "centre")).alias("top")).select("doc", "top.centre")


def _open_groups(percent: int):
    """Links between a block of documents and a block of a group's members: of
    all there are, enough to connect what they connect."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "members", 1 << 20):
            links: list[tuple[int, int]] = []
            for asked, members in zip(batch.column("asked").to_pylist(), batch.column("members").to_pylist()):
                sets = [np.frombuffer(m["shingles"], "<u8") for m in members]
                sizes = np.array([len(s) for s in sets])
                tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(tokens, kind="stable")
                tokens, owners = tokens[order], owners[order]
                joined = {m["doc"]: m["doc"] if not m["linked"] else None for m in members}  # all linked ones are connected

                def top(node):
                    while (up := joined.setdefault(node, node)) is not None and up != node:
                        node = up
                    return None if up is None else node

                for one in asked:
                    own = np.frombuffer(one["shingles"], "<u8")
                    low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
                    counts = high - low
                    places = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
                    common = np.bincount(owners[places], minlength=len(sets))
                    for at in np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)).tolist():
                        a, b = top(one["doc"]), top(members[at]["doc"])
                        if a != b:
                            links.append((one["doc"], members[at]["doc"]))
                            joined[a if a is not None else b] = b if a is not None else None
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                                             names=["a", "b"])

    return run


def _blocks(rows: DataFrame, keys: list[str], sets: DataFrame, name: str) -> DataFrame:
    """The rows of each key with their shingles, in blocks of bounded size."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.sum("n") / BLOCK_TOKENS).alias("blocks"))
    return rows.join(counts, keys).join(sets, "doc").groupBy(*keys, F.pmod(F.xxhash64("doc"), F.col("blocks")).alias("block")).agg(
        F.collect_list(F.struct("doc", "shingles", "linked")).alias(name)).drop("block")


def _find_links(rows: DataFrame, described: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """``a, b``: links between different sets, enough to connect all that are
    connected by similar pairs."""
    first = described.where("first IS NOT NULL").select("doc", "doc_id", F.col("n_shingles").alias("n"), (F.octet_length("first") / 8).alias("firsts"))
    small = first.groupBy("doc", "n", "firsts").agg(F.min("doc_id").alias("doc_id"))
    tokens = staged(_shared_tokens(described, frequent), "shared-shingles")
    small = staged(tokens.groupBy("doc").agg(F.count("*").alias("shared")).join(small, "doc").where(
        F.col("shared") >= _needed("n", percent)), "set-sizes")
    tokens = tokens.join(small.select("doc"), "doc", "left_semi")
    sets = staged(likely_members(rows, "doc_id", small).select("text").mapInArrow(
        _whole_sets, "doc bigint, n bigint, profile binary, shingles binary"), "whole-sets")

    link = percent / 100
    to_centre = staged(_compare(_centres(tokens, small, percent).select(
        F.col("doc").alias("a"), F.col("centre").alias("b"), F.lit(2 * link - 1).alias("least")), sets), "centre-links")
    linked = F.col("common") * 100 >= F.col("united") * percent
    members = staged(small.select("doc", "n").join(to_centre.select(
        F.col("a").alias("doc"), F.col("b").alias("group"), linked.alias("linked"),
        (1 - F.col("common") / F.col("united")).alias("away")), "doc", "left").select(
        "doc", "n", F.coalesce("group", "doc").alias("group"), F.coalesce("linked", F.lit(True)).alias("linked"),
        F.coalesce("away", F.lit(0.0)).alias("away")), "group-members")
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), F.max("away").alias("radius"), F.min("n").alias("low"), F.max("n").alias("high"),
        F.max((~F.col("linked")).cast("int")).alias("has_rest"))

    placed = staged(tokens.join(members.select("doc", "n", "group"), "doc").join(groups.select("group", "size"), "group"), "grouped-shingles")
    matrix = placed.select("token", F.col("group").alias("other"), F.col("size").alias("other_size")).distinct()
    candidates = placed.join(matrix, "token").where(
        "size < other_size OR (size = other_size AND group < other)").groupBy("doc", "n", "other").agg(F.count("*").alias("shared")).where(
        F.col("shared") >= _needed("n", percent)).join(groups.withColumnRenamed("group", "other"), "other").where(
        _sizes_agree("n", "low", "high", percent))
    reach = F.greatest(F.lit(link) - F.col("radius"), F.lit(0.0))
    across = staged(_compare(candidates.select(F.col("doc").alias("a"), F.col("other").alias("b"), reach.alias("least")), sets), "group-candidates")

    asked = across.join(groups.where("size > 1 OR radius > 0").select(F.col("group").alias("b"), "has_rest"), "b").where(
        ~linked | (F.col("has_rest") == 1)).select(F.col("a").alias("doc"), F.col("b").alias("group"), (~linked).alias("all")).join(
        small.select("doc", "n"), "doc").unionByName(members.where("NOT linked").select("doc", "group", F.lit(True).alias("all"), "n"))
    asked = staged(asked.withColumn("linked", F.lit(False)), "group-queries")
    opened = members.join(asked.select("group").distinct(), "group", "left_semi")
    sets = likely_members(sets.select("doc", "shingles"), "doc", asked.select("doc").unionByName(opened.select("doc")))
    blocks = _blocks(asked, ["group", "all"], sets, "asked").join(_blocks(
        opened.withColumn("rest", ~F.col("linked")), ["group", "rest"], sets, "members"), "group").where("all OR rest")
    inside = blocks.select("asked", "members").mapInArrow(_open_groups(percent), "a bigint, b bigint")
    return to_centre.where(linked).select("a", "b").unionByName(across.where(linked).select("a", "b")).unionByName(inside)


def near_duplicate_groups(documents: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document
    itself included.  A text without words has no shingles and no links.  Rows
    with equal sets are linked whatever their ids, so repeated rows stay and are
    linked; a null ``doc_id`` links too but is never a component's id."""
    rows = in_small_batches(documents, SLICE_BYTES).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    frequent = _frequent_shingles(rows)
    described = staged(rows.mapInArrow(_describe(frequent, percent), "doc_id bigint, n_shingles bigint, doc bigint, first binary"), "shingle-sets")
    found = connected_components(_find_links(rows, described, frequent, percent))
    smallest = described.where("n_shingles > 0").groupBy("doc").agg(F.min("doc_id").alias("smallest")).join(
        found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    named = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = staged(smallest.join(named, "component").select("doc", "component_id"), "set-components")
    with_words = described.where("n_shingles > 0").join(classes, "doc").select("doc_id", "n_shingles", "component_id")
    return with_words.unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``,
    with all columns; documents without words all stay."""
    kept = near_duplicate_groups(documents, percent).where("doc_id <=> component_id")
    return only_ids(documents, "doc_id", kept)
