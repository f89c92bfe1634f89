import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.graphs import connected_components
from tessera.llm.simhash import GrayIndex, drop_near_duplicates, fingerprint_links, fingerprint_of, near_duplicate_groups
from tests.llm.conftest import prose


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, distance):
    """Smallest reachable code of each code, by comparing all pairs."""
    root = {c: c for c in codes}
    while True:
        new = {a: min(root[b] for b in codes if (a ^ b).bit_count() <= distance) for a in codes}
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("text", ["", None, "one", "One two", "a b c d", "a b c a b c a b c", "É é\x85x \x1c y\tz", "w " * 70_000])
def test_fingerprint(text):
    assert fingerprint_of(None if text is None else text.encode()) == plain_fingerprint(text)


def test_index_finds_all_close_codes():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:200] ^ np.uint64(5), codes[:90] ^ np.uint64(1 << 60)]))
    found = {(int(q), int(n)) for query, node in GrayIndex(codes).near(codes, 2) for q, n in zip(query, node)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(len(codes)) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 2}


def test_links_connect_across_runs(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 120)]
    unsigned = {b % (1 << 64) for b in base}
    for b in list(unsigned)[:60]:
        for bit in range(0, 64, 9):
            unsigned |= {b ^ 1 << bit, b ^ 1 << bit ^ 1 << (bit + 7) % 64 ^ 1 << (bit + 3) % 64}
    expected = plain_groups(sorted(unsigned), 2)
    signed = [(u - (1 << 64) if u >> 63 else u,) for u in unsigned]
    links = fingerprint_links(spark.createDataFrame(signed, "code long"), 2, run_rows=40)
    roots = {r.node % (1 << 64): r.root for r in connected_components(links).collect()}
    groups, plain = {}, {}
    for u in unsigned:
        groups.setdefault(roots.get(u, u), set()).add(u)
        plain.setdefault(expected[u], set()).add(u)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, plain.values()))


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(201)}
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_and_survivors(make_documents, rng):
    long = prose(rng, 4000)
    near = long.replace(long.split()[2000], "changed", 1)
    other = prose(rng, 50)
    rows = [(7, long), (3, near), (9, long), (9, long), (4, other), (None, other + " x"), (None, prose(rng, 9)), (5, None), (2, " \n"), (1, other), (1, other), (8, prose(rng, 20)), (8, prose(rng, 20))]
    documents = make_documents(rows).withColumn("code", F.lit("clash")).withColumn("component_id", F.lit(0))
    codes = {plain_fingerprint(t) for _, t in rows}
    root = plain_groups(codes, 2)
    least = {}
    for i, t in rows:
        if i is not None:
            r = root[plain_fingerprint(t)]
            least[r] = min(i, least.get(r, i))
    got = near_duplicate_groups(documents).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([(r.doc_id, r.code % (1 << 64), r.component_id) for r in got], key=key) == sorted([(i, c, least.get(root[c])) for i, t in rows for c in [plain_fingerprint(t)]], key=key)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert len({root[plain_fingerprint(r.text)] for r in kept.collect()}) == kept.count() == len({root[c] for c in codes})
    assert near_duplicate_groups(documents.limit(0)).count() == drop_near_duplicates(documents.limit(0)).count() == 0
