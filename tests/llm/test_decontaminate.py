import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.decontaminate import BenchmarkIndex, PatternSearch, benchmark_index, contamination
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        for i in range(max(1, len(other) - window + 1) if other else 0):
            part = other[i : i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_search_finds_overlapping_and_nested_patterns():
    text = b"abababa abcabc aa aaa"
    patterns = [b"aba", b"abab", b"abcabc", b"aa", b"c aa a"]
    found = {(s, patterns[n]) for s, n in PatternSearch(patterns).find(text)}
    assert found == {(i, p) for p in patterns for i in range(len(text)) if text.startswith(p, i)}


@pytest.mark.parametrize("window", [3, 13])
def test_hits_equal_a_plain_comparison(rng, window):
    passages = [prose(rng, n, lang) for n in (1, 2, 5, 13, 14, 30, 60) for lang in ("en", "de")]
    items = [(i, p) for i, p in enumerate(passages)] + [(99, passages[-1]), (100, ""), (101, None), (102, "the  the!"), (103, "a " * 20)]
    index = BenchmarkIndex([(i, None if t is None else t.encode()) for i, t in items], window)
    texts = [prose(rng, 80) + " " + p[: len(p) * 2 // 3].upper().replace(" ", ", ") + ". " + prose(rng, 9) for p in passages]
    texts += ["the-the the", "a " * 50, "", None, "!?", passages[9], passages[11] + passages[12], "É " * 3]
    for text in texts:
        assert index.hits(None if text is None else text.encode()) == plain_hits(text, items, window), text


def test_column_and_odd_tables(spark, make_documents, rng):
    passage = prose(rng, 40)
    benchmark = spark.createDataFrame([(2, passage), (10, passage), (3, None), (None, "unseen words")], "item_id long, text string")
    documents = make_documents([(1, prose(rng, 30) + " " + passage), (1, passage), (None, None), (4, "")])
    found = documents.select("doc_id", contamination(F.col("text"), benchmark_index(benchmark)).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in found] == [(70, 40, ["10", "2"]), (40, 40, ["10", "2"]), (0, 0, []), (0, 0, [])]
    none = benchmark_index(benchmark.limit(0))
    assert documents.select(contamination(F.col("text"), none).alias("f")).where("f.n_hit > 0").count() == 0
    assert documents.limit(0).select(contamination(F.col("text"), none)).count() == 0
