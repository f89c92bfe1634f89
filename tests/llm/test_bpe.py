import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import BytePairCodec, encode_decode, encode_rows
from tests.llm.conftest import prose

ODD = ["", "  a  b ", "a\n\n b", "it's  \t x", "\x1c\x1d a", " x  ", "a<|endoftext|>b <|endoftext|>", " lead", "trail ", "日本語 テスト 👩‍👩‍👧", "x" * 5000, "ab" * 3000, "a\u0085b \u0085 c", "don't we'll I'M", "١٢٣ ½²", " \n a", "a \nb", "a\n b", "é ́x", "nul\x00 \x7f"]


@pytest.fixture(scope="module")
def spec(tokenizer_spec):
    return tokenizer_spec("byte_bpe_50k.json")


@pytest.mark.parametrize("kept", [3, 1000])
def test_same_ids_and_text_as_the_library(spec, rng, kept):
    own, library = BytePairCodec(spec, kept), Tokenizer.from_str(spec)
    for text in ODD + [prose(rng, 200, lang) for lang in ("en", "de")] * 2:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text[:40]
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_partial_characters_decode_to_replacements(spec):
    own, library = BytePairCodec(spec), Tokenizer.from_str(spec)
    ids = library.encode("語", add_special_tokens=False).ids[:1]
    assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_column(spec, make_documents):
    documents = make_documents([(1, "a b"), (1, "a b"), (None, None), (3, "")])
    rows = documents.select(encode_decode(F.col("text"), spec).alias("c")).select("c.*").collect()
    coded = encode_rows(documents, spec).collect()
    assert [tuple(r)[1:4] for r in coded] == [tuple(r) for r in rows] and [r.doc_id for r in coded] == [1, 1, None, 3]
    empty = hashlib.sha256(b"").hexdigest()
    assert [(r.n_tokens, r.decoded_sha256) for r in rows] == [(n, hashlib.sha256(t).hexdigest()) for n, t in ((2, b"a b"), (2, b"a b"), (0, b""), (0, b""))]
    assert rows[0].ids_sha256 == hashlib.sha256(coded[0].ids).hexdigest()
    assert (rows[2].ids_sha256, rows[3].decoded_sha256) == (empty, empty)
    assert documents.limit(0).select(encode_decode(F.col("text"), spec)).count() == 0
