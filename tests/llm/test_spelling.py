import collections
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.spelling import count_words, spelling_variants


def apart(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, least=5, times=5):
    words = {w: n for w, n in counts.items() if w is not None and n >= least}
    near = {w: [v for v in words if apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= times * words[w]:
            form[w] = best
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


@pytest.fixture
def counts(rng):
    letters = "abcdeéz"
    words = {"".join(rng.choices(letters, k=rng.randint(6, 7))) for _ in range(150)}
    for w in sorted(words)[:120]:
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1 :], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1 :], w[::-1]}
    # Ties, a chain of ever more frequent words, and words far longer than others.
    chain = {"spellingg": 5, "spelling": 30, "spellin": 200, "spellinn": 200, "x" * 3000: 5, "x" * 3001: 60}
    return {w: rng.choice([1, 5, 6, 30, 400]) for w in words} | chain


@pytest.mark.parametrize("home_words", [4096, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, counts, home_words):
    words = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long").withColumn("block", F.lit(1))
    assert {tuple(r) for r in spelling_variants(words, home_words=home_words).collect()} == plain_variants(counts)


def test_no_words(spark):
    words = spark.createDataFrame([("seldom", 4)], "word string, n long")
    assert spelling_variants(words).count() == spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(make_documents):
    texts = [None, "", "Über-Größen GRÖSSEN größen x² ÷abcdef", "naïveté " * 40_000, "short word", "snake_cased1letters"]
    plain = collections.Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        plain.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 6)
    documents = make_documents(list(enumerate(texts))).withColumn("word", F.lit("clash"))
    assert {r.word: r.n for r in count_words(documents).collect()} == plain
    assert count_words(documents.limit(0)).count() == 0
