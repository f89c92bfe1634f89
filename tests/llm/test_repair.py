import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.repair import WordCache, compress, read_grammar, read_token_files, write_token_files
from tests.llm.conftest import prose

ODD = ["", " ", "É à J̌ foo, bar. baz.\n\n x", "<|endoftext|> a", "Σας ΣΑΣ.", "it's We'LL a,b a,. ,,, ...", "日本語", "x\u0085y\tz", "foo&&& don't, (a) b) \"q\"", "x" * 3000, "1,234.5 a1b2.", "İstanbul", "ﬁ क़ ŒUVRE", "ª º µ ß"]


@pytest.fixture(scope="module")
def spec(tokenizer_spec):
    return tokenizer_spec("word_bpe_49k.json")


def test_word_cache_equals_the_library(spec, rng):
    library, cache = Tokenizer.from_str(spec), WordCache(spec, kept=50)
    texts = ODD + [prose(rng, 100, lang) + "." for lang in ("en", "de")] * 2
    for own, text in zip(cache.encode(texts) + cache.encode(texts[::-1])[::-1], texts * 2):
        assert np.frombuffer(own, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("lengths", [[1], [0, 5, 0, 900, 1, 0], [4000, 3000], []])
def test_grammar_round_trip(lengths):
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 5, 7), 2000)[: sum(lengths) // 2], np.zeros(sum(lengths), int)])[: sum(lengths)]
    grammar = compress(ids, np.array(lengths, np.int64), base=5, least=4)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.n_ids().tolist() == lengths
    ends = np.append(0, np.cumsum(lengths)).astype(int)
    for i in range(len(lengths)):
        assert grammar.expand(i, i + 1).tolist() == ids[ends[i] : ends[i + 1]].tolist()
    if sum(lengths) > 1000:
        assert len(grammar.symbols) < len(ids) / 10


def test_files_hold_documents_in_order(spark, spec, make_documents, tmp_path, rng):
    rows = [(i, prose(rng, 30)) for i in range(60, 0, -1)] + [(7, "again"), (7, "again"), (None, "no id"), (200, None), (201, "")]
    write_token_files(make_documents(rows), str(tmp_path / "t"), spec, block_ids=500, parts=3)
    files = spark.read.parquet(str(tmp_path / "t"))
    got = read_token_files(files, with_ids=True).orderBy("start").collect()
    library = Tokenizer.from_str(spec)
    ids = [np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for _, t in rows]
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in got) == sorted((i or 0, x) for (i, _), x in zip(rows, ids))
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: i or 0)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.n_tokens == len(r.ids) for r in got)
    assert files.count() > 3 and read_grammar(files.first().asDict()).n_ids().sum() > 0


def test_no_documents(spark, spec, make_documents, tmp_path):
    write_token_files(make_documents([(1, "a")]).limit(0), str(tmp_path / "t"), spec)
    assert read_token_files(spark.read.parquet(str(tmp_path / "t"))).count() == 0
