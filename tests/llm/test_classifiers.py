import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import UNDETERMINED, identify_language, learn_profiles
from tessera.llm.quality import _logits, fit_quality, quality_score, train_quality
from tests.llm.conftest import prose


def junk(rng):
    """Made-up low-quality text: one word over and over, or shouting."""
    return rng.choice([" ".join([prose(rng, 1)] * 80), prose(rng, 60).upper().replace(" ", "!! ")])


def test_quality_of_held_out_texts(spark, make_documents):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80) if i % 4 else junk(rng)) for i in range(400)]
    documents = make_documents(rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), "x") for i in range(300)] + [(1, None, "x"), (None, 1, "x"), (2, 1, "x")], "doc_id long, quality int, text string")
    model = train_quality(documents, labels)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]) > 0.95
    odd = make_documents([(1, None), (2, ""), (3, " "), (4, "x"), (5, "long " * 500_000)])
    assert all(0 <= r.s <= 1 for r in odd.select(quality_score(F.col("text"), model).alias("s")).collect())
    assert documents.limit(0).select(quality_score(F.col("text"), model)).count() == 0
    untrained = train_quality(documents, labels.limit(0))
    assert {r.s for r in odd.select(quality_score(F.col("text"), untrained).alias("s")).collect()} == {0.5}


def test_one_label_alone_scores_near_it():
    assert fit_quality([b"a b c"], np.array([1])).bias > 5


def test_training_lasts_until_few_texts_are_told_apart():
    rng = random.Random(3)
    texts = [(prose(rng, 20) + " " + prose(rng, 20, "de" if i % 2 else "en")).encode() for i in range(10)]
    labels = np.arange(10) % 2
    assert ((_logits(texts, fit_quality(texts, labels)) > 0) == labels).all()


def test_language_of_held_out_texts(make_documents):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(10, 90), lang), lang, lang, 1) for i, lang in enumerate(["en", "de"] * 60)]
    documents = make_documents(rows + [(900, "nothing known", None, "s", 1), (901, None, "en", "s", 1)])
    profiles = learn_profiles(documents.where("doc_id < 80 or doc_id >= 900"))
    assert profiles.names == ["de", "en"]
    found = documents.where("doc_id between 80 and 200").select("lang", identify_language(F.col("text"), profiles).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found]) > 0.95 and all(0 <= r.f.score <= 1 for r in found)
    odd = make_documents([(1, None), (2, ""), (3, "123 — !"), (4, "ÜÄ"), (5, "der " * 600_000)])
    assert [r.f.lang for r in odd.select(identify_language(F.col("text"), profiles).alias("f")).collect()] == [UNDETERMINED] * 3 + ["de"] * 2
    assert learn_profiles(documents.limit(0)).names == []
    assert {r.f.lang for r in odd.select(identify_language(F.col("text"), learn_profiles(documents.limit(0))).alias("f")).collect()} == {UNDETERMINED}
