"""The steps from documents to packed sequences, on a small table of which it is
known what each step has to drop.  All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, score double, keep boolean, part int"  # the last three clash with inner names


def sentences(rng, count):
    plain = "the a river stone garden teacher writes reads small green old house near under always window letter bread".split()
    return ". ".join(" ".join(rng.choice(plain) for _ in range(9)) for _ in range(count))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Clean documents (0 to 299), noise (300 to 339), insults (400 to 519),
    and odd rows, each with labels but for the odd ones."""
    rng = random.Random(3)
    clean = {i: sentences(rng, 12) for i in range(300)}
    noise = {i: "".join(rng.choice("%$#*&=|_QZXJK0123") for _ in range(600)) for i in range(300, 340)}
    rude = {i: sentences(rng, 4) + " YOU are a stupid grobnik idiot!!! you grobnik!!! " * 6 + sentences(rng, 2) for i in range(400, 520)}
    documents = [(i, text, "en") for i, text in (clean | noise | rude).items()]
    labels = [(i, int(i < 300 or i >= 400), int(i >= 400)) for i, _, _ in documents]
    documents += [(600, clean[5], "en"), (601, clean[5].replace(" ", "\t", 1), None), (602, clean[7] + " house", "en"), (603, None, "en"),
                  (604, "", None), (605, " ".join([clean[9], sentences(rng, 4000)]), "en"), (None, sentences(rng, 12), "en"), (10, clean[10], "en")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*row, 0.5, False, 3) for row in documents], SCHEMA).repartition(4).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_step_drops_what_it_should(spark, stored):
    documents = spark.read.parquet(stored + "/documents.parquet")
    left, columns = documents, documents.columns
    dropped = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, left, stored).checkpoint()
        assert kept.columns == columns
        dropped[name] = ids(left) - ids(kept)
        left = kept
    assert dropped == {"quality": set(range(300, 340)), "toxicity": set(range(400, 520)), "exact duplicates": {600, 601, 604},
                       "near duplicates": {602}}
    assert left.where("doc_id = 10").count() == 1
    pieces = corpus_pipeline.STAGES[-1][1](spark, left, stored)
    assert ids(pieces) == ids(left)


def test_no_documents(spark, stored, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(stored + "/documents.parquet").limit(0).write.parquet(folder + "/documents.parquet")
    os.symlink(stored + "/labels.parquet", folder + "/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_words_in_senseless_order_are_dropped(spark, tmp_path):
    """All words begin and end alike, so a text's spelling is the same in any order."""
    rng = random.Random(12)
    words = ["re" + "".join(rng.choice("abcdefgh") for _ in range(4)) + "ten" for _ in range(60)]
    texts = []
    for _ in range(100):
        run = [rng.randrange(60)]
        while len(run) < 120:
            run.append((run[-1] * 7 + rng.randrange(3)) % 60)  # one of three words follows
        texts.append([words[i] for i in run])
    rows = [(i, " ".join(text), "en") for i, text in enumerate(texts)] + [(200 + i, " ".join(rng.sample(texts[i], 120)), "en") for i in range(10)]
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = ids(corpus_pipeline.keep_good_text(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), str(tmp_path)))
    assert kept <= set(range(100)) and len(kept) >= 98
