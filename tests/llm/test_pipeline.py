"""Each stage of the corpus pipeline on a small folder with odd rows, and all of them in a row."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose

GOOD = range(0, 60)
JUNK = range(100, 160)


@pytest.fixture(scope="module")
def folder(spark, make_documents, tmp_path_factory):
    import random

    rng = random.Random(5)
    texts = {i: prose(rng, 120) for i in GOOD} | {i: "buy now!!! $$$ " * rng.randint(20, 40) + str(i) for i in JUNK}
    passage, item = prose(rng, 90), prose(rng, 40)
    texts |= {200: texts[3], 201: texts[3], 202: passage + " " + prose(rng, 80), 203: prose(rng, 90) + " " + passage, 204: item + " " + prose(rng, 60), 205: None, 206: "", 207: None}
    rows = [*texts.items(), (205, None), (9, texts[9])]
    path = str(tmp_path_factory.mktemp("tables"))
    documents = make_documents(rows).withColumn("repeats", F.lit("clash"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i in GOOD), 0) for i in (*GOOD, *JUNK)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, {"passage": passage, "item": item}


def stage(spark, folder, name):
    documents = spark.read.parquet(f"{folder[0]}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, documents, folder[0])
    assert kept.columns == documents.columns
    assert dict(corpus_pipeline.STAGES)[name](spark, documents.limit(0), folder[0]).count() == 0
    return [(r.doc_id, r.text) for r in kept.collect()]


def test_quality_drops_junk_only(spark, folder):
    kept = {i for i, _ in stage(spark, folder, "quality classifier")}
    assert not kept & set(JUNK) and kept >= set(GOOD) | {200, 201, 202, 203, 204}


def test_one_of_each_group_stays(spark, folder):
    kept = [i for i, _ in stage(spark, folder, "near duplicates")]
    assert len(kept) == len(set(kept))
    assert {3, 9, 202, 203, 204, 205} <= set(kept) and not {200, 201, 206, 207} & set(kept)


def test_repeated_passages_go(spark, folder):
    _, texts, shared = folder
    kept = stage(spark, folder, "repeated passages")
    ids = [i for i, _ in kept]
    # Copies are nothing but repeats, so no text of them is left; texts without any text stay.
    assert not {3, 9, 200, 201} & set(ids) and ids.count(205) == 2 and {206, 207} <= set(ids)
    assert all(text == texts[i] for i, text in kept if i in set(GOOD) | {204, 205, 206, 207})
    assert all(shared["passage"][5:-5] not in text and 0 < len(text) < len(texts[i]) for i, text in kept if i in (202, 203))


def test_benchmark_passages_go(spark, folder):
    kept = [i for i, _ in stage(spark, folder, "benchmark decontamination")]
    assert sorted(kept) == sorted([*(i for i in folder[1] if i != 204), 205, 9])


def test_all_stages(spark, folder, tokenizer_spec):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder[0]).collect()}
    assert set(GOOD) | {202, 203} <= rows.keys() <= set(GOOD) | {202, 203, 205}
    ids = Tokenizer.from_str(tokenizer_spec("byte_bpe_50k.json")).encode(folder[1][7], add_special_tokens=False).ids
    assert rows[7].n_tokens == len(ids) and bytes(rows[7].ids) == b"".join(i.to_bytes(4, "little") for i in ids)
