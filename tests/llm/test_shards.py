import zlib
from collections import Counter

import pytest

from tessera.llm import shards
from tessera.llm.shards import interleave_shards


@pytest.mark.parametrize("bucket_rows", [7, 20_000])
def test_shards_match_the_mixture(make_documents, monkeypatch, bucket_rows):
    monkeypatch.setattr(shards, "BUCKET_ROWS", bucket_rows)
    rows = [(i, f"text {i % 50}", "en", "hot" if i % 3 else f"s{i % 5}", 1) for i in range(403)]
    rows += [(None, None, None, None, None), (5, "again", "en", "hot", 1), (5, "again", "en", "hot", 1), (6, "É", "en", None, 1)]
    got = interleave_shards(make_documents(rows), 8).collect()
    assert Counter((r.doc_id, r.source, r.size, r.text_crc32) for r in got) == Counter((i, s, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, s, _ in rows)
    size, total, by_source = Counter(r.shard for r in got), Counter(r.source for r in got), Counter((r.shard, r.source) for r in got)
    assert set(size) == set(range(8)) and max(size.values()) - min(size.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(8) for i in range(size[s])]
    for (_, source), n in by_source.items():
        assert abs(n - total[source] / 8) <= len(total)


def test_few_and_no_rows(make_documents):
    documents = make_documents([(1, "a"), (2, "b")])
    assert sorted(r.slot for r in interleave_shards(documents).collect()) == [0, 0]
    assert interleave_shards(documents.limit(0)).count() == 0
    assert interleave_shards(documents, seed=1).count() == 2
