import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.alignment import align_tokens, merge_ends
from tessera.llm.bpe import byte_letters
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def plain_alignment(rows, spec, model):
    """The tokenizers' own results, aligned by looking every end up in the other sequence."""
    tokenizer, pieces, letters = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model), byte_letters()
    tokenizer.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        token_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        token_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(token_a) != raw or b"".join(token_b) != raw:
            found.append((doc_id, None))
            continue
        end_a = {int(e): k for k, e in enumerate(np.cumsum([len(t) for t in token_a]))}
        end_b = {int(e): k for k, e in enumerate(np.cumsum([len(t) for t in token_b]))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(end_a.keys() & end_b.keys()):
            k, m = end_a[end] + 1, end_b[end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        found.append((doc_id, (len(a), len(b), ";".join(groups), links)))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for doc_id, result in found:
        if result is None:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, "", ""))
            continue
        n_a, n_b, groups, links = result
        best = sum(counts[pair] == most[pair[1]] for pair in links)
        out.append((doc_id, n_a, n_b, len(links), len(links), best, sum(counts[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest(), groups))
    return sorted(out, key=repr)


def test_alignment_equals_a_plain_version(make_documents, tokenizer_spec, piece_model, rng):
    # Made up for the test: odd characters, a special token's string, and texts of very different lengths.
    odd = [None, "", " ", "x", "a  b\n\n", "<|endoftext|> </s> <0x41> ▁", " ﬁ é́ 日本😀", "\x00\x1c", "w" * 5000, "tab\tend "]
    texts = odd + [prose(rng, rng.randint(1, 300), lang) for lang in ("en", "de") for _ in range(20)] + [prose(rng, 20_000)]
    rows = list(enumerate(texts)) + [(3, "x"), (None, "no id")]
    documents = make_documents(rows).withColumn("links", F.lit("clash"))
    spec = tokenizer_spec("byte_bpe_50k.json")
    got = align_tokens(documents, spec, piece_model, with_groups=True)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_alignment(rows, spec, piece_model)
    assert align_tokens(documents.limit(0), spec, piece_model).count() == 0
    assert align_tokens(documents.where("doc_id < 2"), spec, piece_model).agg(F.sum("n_links")).first()[0] == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_pieces_do_not_change_groups(piece):
    rng = np.random.default_rng(4)
    for size in (1, 2, 50, 700):
        a, b = (np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) for _ in range(2))
        both = np.intersect1d(a, b)
        group_a, group_b, last_a, last_b = merge_ends(a, b, piece)
        assert (group_a == np.searchsorted(both, a)).all() and (group_b == np.searchsorted(both, b)).all()
        assert (a[last_a] == both).all() and (b[last_b] == both).all()
