"""Quality, toxicity, vector search, archives and sharding on small tables.
All texts, insults and pages are made up for the tests."""

import base64
import hashlib
import io
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest

from sharetally.llm import components, hamming_search, quality, sharding, toxicity, warc, word_model
from sharetally.session import fresh_dir

SYLLABLES = ["an", "er", "tion", "ing", "ha", "re", "st", "ou", "the", "en"]
INSULTS = ["grobnik", "smarvel", "twizzard"]  # no word of any language


def sentence(rng, count):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(count)).capitalize() + "."


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1.5) for i, t, lang in rows], "doc_id bigint, text string, lang string, features double")


def test_quality_tells_noise_from_text(spark):
    rng = random.Random(1)
    good = [(i, " ".join(sentence(rng, 12) for _ in range(6)), "en") for i in range(200)]
    bad = [(1000, " ".join(w + "***" for w in good[0][1].split()), "en"), (1001, good[1][1].upper().replace(" ", "!! "), "en"),
           (1002, "onter " * 80, "en"), (1003, "x9#k2@ " * 40, None)]
    odd = [(2000, None, "en"), (2001, "", None), (None, good[2][1], "xx")]
    trusted = spark.createDataFrame([(i,) for i in range(150)] + [(3,), (None,)], "doc_id bigint")
    found = quality.judge(documents(spark, good + bad + odd), trusted).collect()
    assert len(found) == len(good + bad + odd)
    kept = {r.doc_id: r.keep for r in found}
    assert not any(kept[i] for i in range(1000, 1004))
    assert sum(kept[i] for i in range(200)) >= 198 and kept[None]


def test_quality_leaves_long_texts_little_margin(spark):
    rows = [(i, "the cat sat on the mat and looked at rain " * n, "en") for i, n in enumerate((1, 5, 100))]
    trusted = spark.createDataFrame([(i,) for i in range(3)], "doc_id bigint")
    found = {r.doc_id: r for r in quality.judge(documents(spark, rows), trusted).collect()}
    usual = max(r.perplexity for r in found.values())
    assert found[0].threshold == pytest.approx(1.2 * usual)
    assert found[0].threshold > found[1].threshold > found[2].threshold > usual
    assert found[2].threshold < 1.01 * usual


def ordered_text(rng, words, count):
    """Each word is followed by one of three."""
    at, found = rng.randrange(len(words)), []
    for _ in range(count):
        found.append(words[at])
        at = (at * 7 + rng.randrange(3)) % len(words)
    return found


def test_quality_tells_the_order_of_words(spark):
    """All words begin and end alike, so a text's spelling is the same in any order."""
    rng = random.Random(8)
    words = ["re" + "".join(rng.choice("abcdefgh") for _ in range(4)) + "ten" for _ in range(60)]
    texts = [ordered_text(rng, words, 120) for _ in range(120)]
    rows = [(i, " ".join(text), "en") for i, text in enumerate(texts)]
    rows += [(1000 + i, " ".join(rng.sample(text, len(text))), "en") for i, text in enumerate(texts[:20])]
    found = quality.judge(documents(spark, rows), spark.createDataFrame([(i,) for i in range(90)], "doc_id bigint")).collect()
    kept = {r.doc_id for r in found if r.keep}
    assert not kept & set(range(1000, 1020)) and len(kept) >= 117


def test_word_surprise_against_plain_counts(spark):
    rng = random.Random(9)
    words = ["ab", "Cd", "é", "x1", "long" * 12, "the", "of"]
    texts = [", ".join(ordered_text(rng, words, rng.randrange(1, 30))) for _ in range(30)] + ["ab unheard of", "", None, "once ab ab"]
    rows = [(i, text, "en", i % 3 != 1) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, trusted boolean").repartition(3)
    trusted = table.where("trusted")
    vocabulary = word_model.learn_vocabulary(trusted)
    chances = word_model.continuations(trusted, vocabulary)
    found = {r.doc_id: r for r in quality.score(table, quality.train(trusted), vocabulary, chances).collect()}

    def number(word):
        return int(word_model.number_pairs([word.encode()], vocabulary)[0][0]) & 0xFFFF

    assert sorted(map(number, words)) == list(range(1, 8)) and number("unheard") == word_model.RARE and vocabulary.rare == 3
    edge = word_model.EDGE
    runs = [[edge, *map(number, (text or "").replace(",", "").split()), edge] for text in texts]
    pairs = [Counter(zip(run, run[1:])) for run in runs]
    follows = Counter(w for _, w in set().union(*(p for p, row in zip(pairs, rows) if row[3])))
    lower = {w: (follows[w] + 1) / (follows.total() + 9) for w in [*range(8), edge]}
    everything = sum((p for p, row in zip(pairs, rows) if row[3]), Counter())
    for i, own in enumerate(pairs):
        others = everything - own if rows[i][3] else everything
        expected = runs[i].count(word_model.RARE) * np.log(3)
        for (u, w), n in own.items():
            shard = [c for (first, _), c in everything.items() if first % word_model.SHARDS == u % word_model.SHARDS]
            once, twice = (max(shard.count(k), 1) for k in (1, 2))
            discount = once / (once + 2 * twice)
            after = [c for (first, _), c in others.items() if first == u]
            chance = (max(others[u, w] - discount, 0) + discount * len(after) * lower[w]) / sum(after) if after else lower[w]
            expected -= n * np.log(chance)
        assert found[i].word_surprise == pytest.approx(expected, rel=1e-5) and found[i].words == len(runs[i]) - 1


def test_quality_without_trusted_text_keeps_all(spark):
    none = spark.createDataFrame([], "doc_id bigint")
    assert all(r.keep for r in quality.judge(documents(spark, [(1, "a b", "en"), (2, None, None)]), none).collect())
    assert quality.judge(documents(spark, []), none).count() == 0


def test_model_chances_add_up(spark):
    model = quality.train(documents(spark, [(1, "one two one three", "en"), (2, "two", "en")]))
    sums = np.exp(-model.astype(np.float64)).reshape(-1, 1 << quality.BITS).sum(axis=1)
    assert np.abs(sums - 1).max() < 0.02


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = sentence(rng, 60).split()
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(toxic)))
    table = documents(spark, rows + [(9000, None, None), (9001, "", "en"), (None, "ok", "en")])
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in toxicity.train(table, known).score(table).collect()}
    assert len(found) == 603 and all(0 <= s <= 1 for s in found.values())
    held_out = [(found[i] >= toxicity.THRESHOLD) == bool(toxic) for i, toxic in labels if i >= 400]
    assert np.mean(held_out) > 0.97 and found[9000] < toxicity.THRESHOLD


def test_toxicity_with_labels_of_one_kind(spark):
    table = documents(spark, [(1, "a", "en"), (2, None, "en")])
    for labels, score in (([], 0.0), ([(1, 1)], 1.0)):
        model = toxicity.train(table, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r.score for r in model.score(table).collect()] == [score] * 2


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    made = centres[rng.integers(0, 12, 3000)] + 0.7 * rng.standard_normal((3000, 32))
    made[100:400] = made[100]  # one vector many times
    return made.astype(np.float32)


def test_neighbours_against_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(hamming_search, "PART_ROWS", 800)
    monkeypatch.setattr(hamming_search, "QUERY_BLOCK_ROWS", 20)
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] + [1.0] * 31), (5150, [None] + [1.0] * 31), (None, [1.0] * 32), (5200, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    found = hamming_search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9
    assert set(got) == set(range(0, 3000, 50)) and all(sorted(x) == [1, 2, 3, 4, 5] for x in got.values())
    hits = 0
    for query, ranks in got.items():
        near = unit @ unit[query]
        near[query] = -2
        hits += len({v for v, _ in ranks.values()} & set(np.lexsort((np.arange(3000), -near.round(12)))[:5].tolist()))
    assert hits / (5 * len(got)) >= 0.9
    assert [got[150][k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]  # ties go to the smaller id


def test_equal_vectors_have_equal_scores(spark):
    """Copies of a vector lie at many places of the table, where sums over a
    whole matrix may differ in their last digit."""
    rng = np.random.default_rng(6)
    near = rng.standard_normal(37)
    rows = [(i, (near if i % 3 == 1 else rng.standard_normal(37)).tolist()) for i in range(600)]
    rows[0] = (0, (near + 0.1).tolist())
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = hamming_search.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 4, 7, 10, 13] and len({r.score for r in found}) == 1


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id bigint, embedding array<float>")
    found = hamming_search.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 2), (2, 1)]
    assert hamming_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_archives_round_trip(spark):
    rng = random.Random(5)
    big = "<p>" + sentence(rng, 60)
    rows = [(i, f"https://site.example/{i}", f"<html>{sentence(rng, 80)}</html>") for i in range(60)]
    rows += [(70, "https://a.example/é x", big), (65, None, big), (71, "u", big), (72, "u", None), (73, "u", ""), (74, "u", "same"),
             (75, "u", "same"), (None, "u", big), (76, "u", "ü" * 200_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    found = warc.archive_round_trip(pages).collect()
    assert len(found) == len(rows)
    text = {i: (t or "").encode() for i, _, t in rows}
    for r in found:
        assert r.payload_bytes == len(text[r.page_id]) and r.payload_digest == hashlib.sha256(text[r.page_id]).hexdigest()
        revisit = r.page_id in (70, 71, None)
        assert (r.record_type, r.refers_to) == (("revisit", 65) if revisit else ("response", None))
        assert r.payload == (None if revisit else text[r.page_id])
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    digest = hashlib.sha256(b"payload").hexdigest()
    record = warc.build_record(1, "https://a.example/", b"payload", digest, None)
    archive = warc.build_archive([record] * 3)
    assert [r["payload"] for r in warc.read_archive(io.BytesIO(archive))] == [b"payload"] * 3
    for broken in (archive[4:], archive[:-1], archive[:3], archive + b"rest", warc.build_archive([record.replace(b"payload", b"pay", 1)]),
                   warc.build_archive([record.replace(b"WARC/1.1", b"WARC/9.9")]), warc.build_archive([record[:-2]]),
                   warc.build_archive([record.replace(digest.encode(), b"0" * 64)]), warc.build_archive([record.replace(b"WARC-Date", b"Date")])):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_archive(io.BytesIO(broken)))


def archive_record(kind, block, version="1.0", **headers):
    """A record as other programs write it; its content is made up."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "WARC-Date": "2019-05-06T07:08:09Z",
             "Content-Length": len(block), **{name.replace("_", "-"): value for name, value in headers.items()}}
    return f"WARC/{version}\r\n".encode() + "".join(f"{n}: {v}\r\n" for n, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark):
    zstandard = pytest.importorskip("zstandard")
    body = b"<p>" + b"harbour weather " * 5000
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "https://quay.example/"}
    records = [
        archive_record("warcinfo", b"software: crawler\r\n", Content_Type="application/warc-fields"),
        archive_record("request", b"GET / HTTP/1.1\r\nHost: quay.example\r\n\r\n", Content_Type="application/http; msgtype=request"),
        archive_record("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n  b\r\n\r\n" + body, WARC_Payload_Digest=sha1, **http),
        archive_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n", "1.1",
                       WARC_Payload_Digest="sha1:" + hashlib.sha1(b"hi").hexdigest(), **http),
        archive_record("resource", b"plain", Content_Type="text/plain", WARC_Block_Digest="md5:" + hashlib.md5(b"plain").hexdigest()),
        archive_record("revisit", b"", WARC_Payload_Digest=sha1, WARC_Refers_To="<urn:uuid:response>", **http)]
    payloads = [b"software: crawler\r\n", b"", body, b"2\r\nhi\r\n0\r\n\r\n", b"plain", None]
    trained = zstandard.train_dictionary(2000, [r + bytes([i]) for i in range(20) for r in records])
    with_dictionary = b"".join(zstandard.ZstdCompressor(dict_data=trained).compress(r) for r in records)
    without = b"".join(zstandard.ZstdCompressor().compress(r) for r in records)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    archives = {"compressed": struct.pack("<II", 0x184D2A5D, len(packed)) + packed + with_dictionary,
                "plain": struct.pack("<II", 0x184D2A5D, len(trained.as_bytes())) + trained.as_bytes() + with_dictionary,
                "none": without, "padded": without + struct.pack("<II", 0x184D2A50, 3) + b"end"}
    folder = fresh_dir(spark, "other-archives").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    for name, archive in archives.items():
        assert [r["payload"] for r in warc.read_archive(io.BytesIO(archive))] == payloads
        with open(f"{folder}/{name}.warc.zst", "wb") as file:
            file.write(archive)
    found = warc.read_archives(spark, folder).where("record_type = 'response' AND payload_bytes > 100 OR record_type = 'revisit'").collect()
    assert len(found) == 2 * len(archives)
    for r in found:
        if r.record_type == "revisit":
            assert (r.payload_bytes, r.payload_digest, r.refers_to_record) == (None, sha1, "<urn:uuid:response>")
        else:
            assert (r.page_id, r.url, r.payload_digest) == (None, "https://quay.example/", hashlib.sha256(body).hexdigest())
    for broken in (records[2].replace(b"harbour", b"Harbour", 1), records[4].replace(b"plain\r\n\r\n", b"plaiN\r\n\r\n")):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_archive(io.BytesIO(zstandard.ZstdCompressor().compress(broken))))


def test_sharding_is_even_and_stable(spark):
    shards = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(shards, 4099), sharding.lookup_table(shards[:-1], 4099)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if b is not None and a != 9)
    assert moved / len(before) < 0.15
    rows = spark.createDataFrame([(i, "x") for i in range(500)] + [(None, "y"), (3, "z")], "doc_id bigint, slot string")
    found = sharding.place(rows, shards, 4099).collect()
    assert len(found) == 502 and len({r.shard for r in found if r.doc_id == 3}) == 1
    assert all(r.shard == shards[before[r.slot]] for r in found)
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 100)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 90)] + [(200, i) for i in range(201, 260)] + [(300, 300), (401, 400), (400, 401)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(91)}, **{i: 200 for i in range(200, 260)}, 400: 400, 401: 400}
    assert fresh_dir(spark, "unused")
