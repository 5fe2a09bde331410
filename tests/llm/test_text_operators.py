"""Duplicates, repeated lines, tokens and packing against plain readings of
small tables.  All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from sharetally.llm import bpe, exact_dedup, line_dedup, near_duplicates, packing
from sharetally.llm.vocabulary import SPLIT_PATTERN, read_ranks, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, part int, block string"  # the last two clash with inner names
SPACE = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", 7, "x") for i, t in rows], SCHEMA).repartition(3)


def words(seed, count, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def odd_rows():
    """Nulls, empty and blank texts, ties, repeated rows, a very long text."""
    long_text = " ".join(words(1, 30_000))
    return [(1, None), (2, ""), (3, " \n "), (4, "a  b\tc"), (5, "a b c"), (6, "a b c"), (6, "a b c"), (7, " a b c"),
            (8, long_text), (9, long_text.replace(" ", "\n")), (10, long_text + "x"), (None, "a b c"), (None, "only here"),
            (11, "é　ü A\x00B")]


def test_exact_duplicates(spark):
    rows = sorted(set(odd_rows()), key=str)
    norm = {(i, t): re.sub(f"[{SPACE}]+", " ", t or "") for i, t in rows}
    expected = {}
    for key, text in norm.items():
        ids = [i for (i, _), other in norm.items() if other == text]
        keep = min((i for i in ids if i is not None), default=None)
        expected[key[0], hashlib.sha256(text.encode()).hexdigest()] = (keep, len(ids), key[0] == keep)
    found = exact_dedup.exact_duplicates(table(spark, odd_rows())).collect()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(expected)


def test_equal_blocks_in_other_places_are_other_texts(spark):
    block = exact_dedup.BLOCK_BYTES
    a, b = "a" * block, "b" * block
    texts = [a + b, b + a, a, a + a, a + a + a, a + b + a, a + b + b, a + b]
    found = exact_dedup.exact_duplicates(table(spark, enumerate(texts))).where("NOT kept").collect()
    assert [(r.doc_id, r.keep_id) for r in found] == [(7, 0)]


def test_dropping_exact_duplicates_keeps_columns(spark):
    documents = table(spark, odd_rows())
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 7, 8, 10, 11]


def plain_components(sets, percent=75):
    """The smallest reachable id of each document, by comparing all pairs."""
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            component[high] = low
    return {i: top(i) for i in sets}


def shingles(text):
    found = [w for w in re.split(f"[{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def variations(seed, base, count, changes):
    rng = random.Random(seed)
    for _ in range(count):
        text = list(base)
        for _ in range(changes):
            text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
        yield " ".join(text)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TOKENS", 300)  # many small blocks
    passage = words(5, 60)
    texts = [None, "", "  ", "One two", "one TWO", "one two three", "one two three four five", "One two three four five"]
    for seed, changes in ((1, 1), (2, 4), (3, 6), (4, 8), (5, 11)):  # from plain copies to hardly similar ones
        texts += variations(seed, words(10 + seed, 120), 25, changes)
    texts += [" ".join(words(100 + i, 20 + 7 * i) + passage) for i in range(30)]  # one passage in many texts
    chain = words(99, 200)
    texts += [" ".join(chain[i:i + 100]) for i in range(0, 90, 9)]  # each like the next, the ends unlike
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, enumerate(texts))).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(sets)


def test_near_duplicates_of_a_centre_that_joined_another_group(spark, monkeypatch):
    """``q`` is like ``a`` only, whose group's centre ``b`` is itself in the group
    of ``c``.  Who asks whom depends on the hashes, so there are many such families."""
    monkeypatch.setattr(near_duplicates, "FREQUENT_SHINGLES", 1)  # order by hash, as for most shingles of a large table
    texts = []
    for family in range(300):
        new = iter(f"f{family}n{i}" for i in range(1000))
        b = [next(new) for _ in range(104)]
        a = [next(new) for _ in range(32)] + b[32:]
        c = b[:-31] + [next(new) for _ in range(31)]
        q = [next(new) for _ in range(6)] + a[6:-8] + [next(new) for _ in range(8)]
        d = [next(new) for _ in range(50)] + c[50:]
        texts.append([" ".join(text) for text in (a, b, c, q, d)])
    expected = {}
    for family, own in enumerate(texts):
        expected |= plain_components({5 * family + i: shingles(t) for i, t in enumerate(own)})
    found = near_duplicates.near_duplicate_groups(table(spark, enumerate(itertools.chain(*texts)))).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates.near_duplicate_groups(table(spark, odd_rows())).collect()
    assert len(found) == len(odd_rows())
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups[5] == groups[6] == groups[7] == 4 and groups[9] == groups[10] == 8 and groups[2] == 2
    kept = near_duplicates.drop_near_duplicates(table(spark, odd_rows()))
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 3, 4, 8, 11}


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_lines(spark, partitions, monkeypatch):
    rng = random.Random(3)
    pool = [f"Line number {i} that is long enough to be a key" for i in range(12)] + ["short", "", "ü" * 39, "ü" * 40]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", " "])
                          for _ in range(rng.randrange(8)))) for i in range(60)] + [(60, None), (None, pool[0]), (7, pool[1])]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    held = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(-1 if i is None else i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        expected.append((-1 if i is None else i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = line_dedup.line_bitmaps(table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found) == sorted(expected)


def test_tokens_equal_the_tokenizer_library(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(2)
    texts = ["", None, "  \n\n x", "don't STOP 1234567 　zz \U0001f600 é", "a" * 3000, "ab" * 900, "<|endoftext|>", "\x00\xa0 é"]
    texts += ["".join(rng.choice("abcdetinosr  ü\n.,1") for _ in range(300)) for _ in range(60)]
    encoded = bpe.encode_documents(table(spark, enumerate(texts)), path)
    for row in bpe.decode_documents(encoded, path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = packing.hilbert_key(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [None, "", "a b c", "a b c"] + [" ".join(words(i, 40 * i)) for i in range(30)]
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    pieces = packing.pack_documents(table(spark, enumerate(texts)), path, 256).collect()
    for i, own in ids.items():
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            part = own[at:at + piece.length].tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(own))
            assert piece.ids == part  # also where the document fills a sequence alone
            at += piece.length
        assert at == len(own)
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0  # no padding at all


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert line_dedup.line_bitmaps(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert bpe.encode_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
