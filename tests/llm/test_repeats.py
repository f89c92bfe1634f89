import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.repeats import common_prefixes, cut_repeats, equal_windows, remove_repeats, suffix_array
from tests.llm.conftest import prose


def plain_removal(texts, length):
    """Kept bytes, removed bytes and stretches of each text, from a table of all windows."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0])))
    return out


@pytest.mark.parametrize("data", [b"", b"a", b"banana", b"a" * 50, bytes(range(30)) * 9, b"abracadabra" * 20 + b"x"])
def test_suffix_array_and_prefixes(data):
    array = np.frombuffer(data, np.uint8)
    order = suffix_array(array, max(8, len(data)))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:]) or 0 in data
    shared = common_prefixes(array, order, 40, lanes=3)
    for one, two, n in zip(order[:-1], order[1:], shared[1:]):
        a, b = data[one:], data[two:]
        assert n == min(40, next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))


def test_order_of_suffixes_that_end_in_zero_bytes():
    data = b"a\0\0b\0a\0\0\0"
    order = suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_windows_of_parts_that_share_more_than_a_window():
    # Random texts of two letters, made up for the test: pairs that differ only far behind a window's end.
    rng = np.random.default_rng(5)
    letters = lambda n: rng.choice(list(b"ab"), n).astype(np.uint8).tobytes()
    parts = []
    for _ in range(50):
        shared = letters(300)
        parts += [shared + b"b" * 60, shared + b"a" * 60, letters(368), letters(368)]
    seen, at = {}, 0
    for part in parts:
        for i in range(len(part) - 199):
            seen.setdefault(part[i : i + 200], []).append(at + i)
        at += len(part)
    place, _, count = equal_windows(parts, 200)
    assert dict(zip(place.tolist(), count.tolist())) == {i: len(same) for same in seen.values() for i in same}


@pytest.mark.parametrize("shard_bytes", [600, 4 << 20])
def test_removal_equals_a_plain_comparison(make_documents, rng, shard_bytes):
    passage, header, long = prose(rng, 90), prose(rng, 45), prose(rng, 300, "de")
    texts = [prose(rng, 60) + passage[a:b] + prose(rng, 50) for a, b in ((0, 500), (0, 199), (3, 203), (100, 420), (0, 500), (90, 350))]
    texts += [header + " " + prose(rng, 40 + i) for i in range(30)]
    texts += [long, long, long[:700] + "X" + long[701:], long[5:230], "ab " * 300, "ab " * 90, "ab ", None, "", "é" * 150, prose(rng, 200) + passage + prose(rng, 3) + passage]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[10])]
    got = remove_repeats(make_documents(rows).withColumn("k1", F.lit("clash")), length=200, shard_bytes=shard_bytes).collect()
    raw = [(t or "").encode() for _, t in rows]
    expected = sorted(zip([i if i is not None else -1 for i, _ in rows], map(len, raw), plain_removal(raw, 200)))
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.repeats.n_bytes, (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans)) for r in got) == expected


def test_cut_characters_and_empty_table(make_documents):
    shared = "é" * 120
    documents = make_documents([(1, "a" + shared), (2, "b" + shared)])
    kept = cut_repeats(documents, length=51).select(F.col("text").alias("t"))
    assert sorted(r.t for r in kept.collect()) == ["a", "b"]
    assert remove_repeats(documents.limit(0)).count() == 0
